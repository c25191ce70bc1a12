"""Publishing rows into an existing table of other types: values are converted, never the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType, StringType

from .catalog import overwrite_table

# A whole number in text: outer white space of any kind, a sign, leading zeros, digits.
WHOLE_NUMBER = r"^[\s\p{Z}]*([+-]?)0*([0-9]+)[\s\p{Z}]*$"


def converted(value: Column, source: DataType, target: DataType) -> Column:
    """``value`` as the target type; NULL where it can't be converted or doesn't fit.

    Text becomes a whole number only if it holds nothing else. Numbers with a fraction are rounded half up from their exact
    value to the decimals of the target.
    """
    if isinstance(source, StringType) and isinstance(target, IntegralType):
        number = F.concat(F.regexp_extract(value, WHOLE_NUMBER, 1), F.regexp_extract(value, WHOLE_NUMBER, 2))
        return F.nullif(number, F.lit("")).try_cast(target)
    if isinstance(source, FractionalType) and isinstance(target, DecimalType):
        finite = F.abs(value) < F.lit(float("inf"))  # false for NaN too
        return F.when(finite, value.try_cast(target))
    return value.try_cast(target)


def publish_into(df: DataFrame, table: str) -> DataFrame:
    """Replace the contents of the catalog table ``table`` by the rows of ``df`` and return the table.

    Columns match by name, whatever their order and capitals. Columns that the table lacks are left out, and those that only
    the table has become NULL. The table keeps its declared columns, order and types, and every row arrives.
    """
    spark = df.sparkSession
    given = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in spark.table(table).schema.fields:
        source = given.get(field.name.lower())
        value = F.lit(None).cast(field.dataType) if source is None else converted(df[source.name], source.dataType, field.dataType)
        columns.append(value.alias(field.name))
    overwrite_table(df.select(*columns), table)
    return spark.table(table)
