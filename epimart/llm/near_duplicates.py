"""Near-duplicate documents by word shingles: sketches, banding, exact confirmation and components.

1. Every document becomes the set of its distinct word shingles. Documents with equal sets form one class, whose
   smallest ``doc_id`` stands for it from then on, so masses of exact copies cost no comparisons.
2. Each class is sketched (``sketching``), and its bands are its candidate keys.
3. Candidates are compared on their full sets (``linking.confirm``); links are followed to components.

Defined cases: a document without words, or a null text, has an empty set and is linked with nothing. Rows that repeat
a ``doc_id`` are one class if their sets are equal. A null ``doc_id`` is ordered after every other one: the row is
compared like any other, and names itself only if nothing else is in its component. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import linking, sketching, textkit
from epimart.session import bounded_broadcast, cut_lineage

#: 20 bands of 6 coordinates find a pair of 85 % similarity with a chance of 99.99 %, and one of 80 % with 99.7 %.
BANDS, ROWS = 20, 6
#: The largest list of candidate classes that is sent to every executor; a longer one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_LAST = (1 << 63) - 1


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, textkit.Words]]:
    for batch in textkit.slices(batches, "text"):
        yield batch, textkit.distinct(textkit.hash_shingles(textkit.hash_words(batch.column("text")), words))


def _digests(sets: textkit.Words) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over each set: equal sets have equal digests."""
    out = []
    for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        sums = np.zeros(len(sets.hashes) + 1, dtype=np.uint64)
        np.cumsum(textkit.mix(sets.hashes ^ np.uint64(seed)), out=sums[1:])
        out.append((sums[sets.bounds[1:]] - sums[sets.bounds[:-1]]).view(np.int64))
    return out[0], out[1]


def _candidate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield linking.thin(batch.column("bands").flatten().to_numpy(), np.repeat(batch.column("low").to_numpy(), BANDS))


def _order(doc_id: Column) -> Column:
    return F.coalesce(doc_id, F.lit(_LAST))


def _grouped(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``doc_id``, ``version`` (a hash of its text), ``n_shingles`` and set digest; and the component of each digest."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text")
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_sets(batches, words):
            low, high = _digests(sets)
            table = sketching.new_sketch(len(low), BANDS * ROWS)
            sketching.fill(table, sets.hashes, sets.bounds)
            keys = sketching.band_keys(table, BANDS, ROWS)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1)), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(np.diff(sets.bounds)), pa.array(low), pa.array(high), lists],
                ["doc_id", "version", "n_shingles", "low", "high", "bands"],
            )

    schema = "doc_id long, version long, n_shingles long, low long, high long, bands array<long>"
    sketched = cut_lineage(texts.mapInArrow(sketch, schema))
    shaped = sketched.where("n_shingles > 0")
    classes = shaped.groupBy("low", "high").agg(F.min(_order(F.col("doc_id"))).alias("first_doc"), F.min("bands").alias("bands"))
    buckets = classes.select("low", "bands").mapInArrow(_candidate_keys, "key long, id long")
    groups = linking.components(linking.bucket_links(buckets))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _shingle_sets(batches, words):
            bytes_of = [sets.hashes[a:b].tobytes() for a, b in zip(sets.bounds[:-1], sets.bounds[1:], strict=True)]
            found = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bytes_of, pa.binary())], ["id", "items"])
            yield found.filter(pa.array(_digests(sets)[0] == batch.column("id").to_numpy()))  # a doc_id can have other texts

    standing = classes.join(groups, F.col("low") == F.col("id"), "left_semi").select(F.col("low").alias("id"), "first_doc")
    standing = cut_lineage(standing)
    wanted = texts.join(bounded_broadcast(standing, BROADCAST_ROWS), _order(texts["doc_id"]) == F.col("first_doc"))
    records = wanted.select("id", "text").mapInArrow(full_sets, "id long, items binary").dropDuplicates(["id"])
    links = linking.confirm(groups, records, percent)
    found = linking.components(links)

    members = classes.select("low", "high", "first_doc").join(found, F.col("low") == F.col("id"), "left")
    return sketched.drop("bands"), members.select("low", "high", "first_doc", F.coalesce("root", "low").alias("component"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose shingle sets are at least ``percent`` similar.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable) and
    ``kept`` (whether the document is the one that stands for its component).
    """
    rows, members = _grouped(docs, words, percent)
    names = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = members.join(names, "component").select("low", "high", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.nullif("component_id", F.lit(_LAST))).otherwise(F.col("doc_id"))
    return (
        rows.join(named, ["low", "high"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def text_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``version`` (``xxhash64`` of the text) and ``component`` of every text with words, each once.

    Near duplicates have the same ``component``, a number without further meaning.
    """
    rows, members = _grouped(docs, words, percent)
    return rows.where("n_shingles > 0").join(members, ["low", "high"]).select("doc_id", "version", "component").distinct()


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, less every row that is a near duplicate of an earlier one.

    Rows are ordered by ``doc_id``, then by a hash of their text. Of rows that repeat both, one stays.
    """
    rows, members = _grouped(docs, words, percent)
    place = F.struct(_order(F.col("doc_id")).alias("_doc"), F.col("version").alias("_version"))
    placed = rows.where("n_shingles > 0").join(members, ["low", "high"]).select("component", place.alias("place"))
    first = placed.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    among = placed.groupBy("component", "place").agg(F.count("*").alias("copies")).join(first, "component")
    decided = cut_lineage(among.select("place.*", (F.col("place") > F.col("first")).alias("_gone"), "copies").where("_gone or copies > 1"))
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"), _order(docs["doc_id"].cast("long")).alias("_doc"), F.xxhash64(docs["text"]).alias("_version"))
    single = keyed.join(bounded_broadcast(decided, BROADCAST_ROWS), ["_doc", "_version"], "left_anti")
    repeated = keyed.join(bounded_broadcast(decided.where("not _gone"), BROADCAST_ROWS), ["_doc", "_version"]).dropDuplicates(["_doc", "_version"])
    return single.select("_row").union(repeated.select("_row")).select("_row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the folder in groups that share at least 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
