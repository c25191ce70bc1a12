"""Sharding by sampled splitters: shards of nearly equal bytes whose groups stay together where they can.

1. Keys are sampled in proportion to the size of their records (and a little to their number, so that masses of tiny
   records count too). Quantiles of the sample are the splitters, many more than there are shards.
2. Records are assigned to the ranges between splitters. A key so heavy that several splitters fall on it gets a range
   of its own. Ranges still overfull are subdivided.
3. The exact sizes of all ranges, a short list, decide which shard takes which ranges: largest first, each to the
   emptiest shard. The parts of a heavy key go first and stay together; only what would fill a shard beyond its equal
   share of the bytes goes to further shards.

Only DataFrame functions touch the records. Defined cases: a null key is a key like any other; repeated rows are
separate records; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epimart.llm.ranges import constant_array, range_of
from epimart.session import cut_lineage

RANGES_A_SHARD = 64
SAMPLES_A_RANGE = 64
#: Beyond this many records a range, there are more ranges, so that numbering a range stays a small task.
RECORDS_A_RANGE = 1_000_000


def assign_shards(records: DataFrame, group: Column, size: Column, shards: int) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2 ... within the shard).

    ``group`` says which records belong together; a group is divided only if no shard has room for all of it within
    its equal share of the bytes. ``size`` is a number of bytes; null counts as 0. A column of ``records`` named like a new one is replaced.
    """
    drawn = records.select(
        F.struct(*[records[c] for c in records.columns]).alias("row"),
        F.shiftright(F.xxhash64(group), 12).alias("key"),  # 52 bits, which percentiles return exactly
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.monotonically_increasing_id()).alias("draw"),
    )
    drawn = cut_lineage(drawn)
    total, count = drawn.agg(F.sum("size"), F.count("*")).first()
    ranges = max(RANGES_A_SHARD * shards, (count or 0) // RECORDS_A_RANGE)
    weight = (F.col("size") / F.lit(float(total or 1)) + F.lit(1.0 / max(count, 1))) / 2 * (ranges * SAMPLES_A_RANGE)
    copies = F.floor(weight + F.pmod("draw", F.lit(1_000_003)) / 1_000_003).cast("int")
    sample = drawn.where(copies > 0).select(F.explode(F.array_repeat("key", copies)).alias("key"))
    quantiles = [k / ranges for k in range(1, ranges)]
    splitters = sample.agg(F.percentile_approx("key", quantiles, 10 * ranges)).first()[0] or []
    heavy = {a for a, b in zip(splitters, splitters[1:], strict=False) if a == b}
    bounds = sorted({*splitters, *(k + 1 for k in heavy)})

    placed = drawn.withColumn("range", range_of(F.col("key"), bounds))
    parts = [1] * (len(bounds) + 1)
    for row in placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        over = max(row["size"] / max(total, 1), row["n"] / count) * ranges
        if over > 2:
            parts[row["range"]] = int(over) + 1
    firsts = [0]
    for n in parts:
        firsts.append(firsts[-1] + n)
    alone = [int(b in heavy) for b in [None, *bounds]]
    spread = F.when(F.get(constant_array(alone), "range") == 1, F.col("draw")).otherwise(F.xxhash64("key"))
    part = F.pmod(spread, F.get(constant_array(parts), "range"))
    placed = placed.withColumn("cell", (F.get(constant_array(firsts), "range") + part).cast("int"))

    shard_of, offset_of = [0] * firsts[-1], [0] * firsts[-1]
    fill, rows = [(0, s) for s in range(shards)], [0] * shards
    cells = placed.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    cells.sort(key=lambda c: (-c["size"], c["cell"]))
    whole, single = defaultdict(list), []
    for cell in cells:
        at = bisect_right(firsts, cell["cell"]) - 1
        (whole[at] if alone[at] else single).append(cell)

    def give(some: list) -> None:
        """Hand cells to the emptiest shard."""
        used, shard = heapq.heappop(fill)
        for cell in some:
            shard_of[cell["cell"]], offset_of[cell["cell"]] = shard, rows[shard]
            rows[shard] += cell["n"]
            used += cell["size"]
        heapq.heappush(fill, (used, shard))

    for group in sorted(whole.values(), key=lambda g: (-sum(c["size"] for c in g), g[0]["cell"])):
        while group:
            room, taken = (total or 0) / shards - fill[0][0], 0
            while taken < len(group) and group[taken]["size"] <= room:
                room -= group[taken]["size"]
                taken += 1
            if not taken:  # no shard has room for another cell of it
                single += group
                break
            give(group[:taken])
            group = group[taken:]
    for cell in sorted(single, key=lambda c: (-c["size"], c["cell"])):
        give([cell])

    place = F.row_number().over(Window.partitionBy("cell").orderBy("key", "draw")) - 1
    new = {
        "shard": F.get(constant_array(shard_of), "cell").cast("int"),
        "slot": F.get(constant_array(offset_of), "cell") + place,
    }
    kept = [F.col("row").getField(c).alias(c) for c in records.columns if c not in new]
    return placed.select(*kept, *[c.alias(name) for name, c in new.items()])


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write records that carry ``shard`` and ``slot`` into one new folder for each shard, in slot order."""
    assigned.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document of the folder, of 8 with nearly equal bytes; equal texts lie together."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same")
    )
    return assign_shards(docs, F.col("same"), F.col("size"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
