"""Distributed grouping of similar sets: candidate buckets, exact confirmation, connected components.

A similarity operator sketches its records into band keys. Records that share a key are candidates. ``confirm`` then
compares the full sets of each candidate group and returns links, and ``components`` follows the links.

No step gathers a whole group in one task. Keys are thinned before they are shuffled, components are found with repeated
joins, and a large candidate group is dealt into blocks that separate tasks compare. Each task returns at most one link
per record, not every similar pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm import textkit
from epimart.session import bounded_broadcast, cut_lineage

#: Most records, and most bytes of them, that one block of a candidate group holds on average.
BLOCK_RECORDS = 256
BLOCK_BYTES = 4_000_000
#: Records of a large group, on average, that every block of it is compared with.
PIVOTS = 8
#: Keys that one task holds while it deals them out, and about as many that it sorts.
KEYS_AT_ONCE = 1_000_000
#: The longest list of large groups that is sent to every executor; a longer one is joined by a shuffle.
BROADCAST_GROUPS = 1_000_000


def thin(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Rows of ``key`` and ``id`` that link the same records as the given ones, with each given key only once.

    The smallest id of a key keeps it. Every other one is tied to that id by a key of their own, so a key that a third
    of all records share is shuffled once a batch instead of once a record.
    """
    again = pd.Index(keys).duplicated(keep=False)
    alone, keys, shared = (keys[~again], ids[~again]), keys[again], ids[again]
    order = np.lexsort((shared, keys))
    keys, shared = keys[order], shared[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    least = shared[new][np.cumsum(new) - 1]
    tied = pd.DataFrame({"a": shared, "b": least})[shared != least].drop_duplicates()
    a, b = tied["a"].to_numpy(), tied["b"].to_numpy()
    own = textkit.mix(textkit.mix(a.view(np.uint64)) + b.view(np.uint64)).view(np.int64)
    columns = [np.concatenate((alone[0], keys[new], own, own)), np.concatenate((alone[1], shared[new], a, b))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "id"])


def bucket_links(bands: DataFrame) -> DataFrame:
    """Link every record of a bucket to the smallest id in it.

    ``bands`` has ``key`` and ``id``. Returns distinct ``a``, ``b`` with ``a > b``; buckets of one record give none.
    """
    smallest = F.min("id").over(Window.partitionBy("key"))
    return (
        bands.withColumn("least", smallest)
        .where("id > least")
        .groupBy(F.col("id").alias("a"), F.col("least").alias("b"))
        .agg(F.lit(1).alias("n"))
        .drop("n")
    )


def pack(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Deal ``key`` and ``id`` out to ``parts`` by key, thinned and with many of them in one row.

    Moving a few long rows costs a fraction of moving every key on its own.
    """
    held: list[pa.RecordBatch] = []

    def flush() -> pa.RecordBatch:
        rows = thin(*(np.concatenate([batch.column(name).to_numpy() for batch in held]) for name in ("key", "id")))
        key, identity = (rows.column(name).to_numpy() for name in ("key", "id"))
        part = (textkit.mix(key.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        used = np.flatnonzero(np.diff(edges))
        cut = [[piece.tobytes() for piece in np.split(column[order], edges[used[1:]])] for column in (key, identity)]
        return pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c, pa.binary()) for c in cut]], ["part", "keys", "ids"])

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= KEYS_AT_ONCE:
            yield flush()
            held.clear()
    if held:
        yield flush()


def packed_links(packed: DataFrame, parts: int) -> DataFrame:
    """``bucket_links`` of keys that ``pack`` has dealt out to ``parts``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(batch.column("keys").to_pylist(), batch.column("ids").to_pylist()) for batch in batches]
        if not rows:
            return
        keys, ids = (np.frombuffer(b"".join(piece for batch in rows for piece in batch[side]), np.int64) for side in (0, 1))
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        least = np.repeat(np.minimum.reduceat(ids, first), np.diff(first, append=len(keys)))
        found = pd.DataFrame({"a": ids, "b": least})[ids > least].drop_duplicates()
        yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return packed.repartition(parts, "part").select("keys", "ids").mapInArrow(link, "a long, b long").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every vertex either has one smaller neighbour that has none itself, or only larger ones."""
    ends = edges.select(F.col("a").alias("v"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    counts = ends.groupBy("v").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return counts.where("up > 1 or (up = 1 and n > 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): each linked ``id`` with ``root``, the smallest id it reaches.

    Alternates two steps until nothing changes: every vertex passes the smallest neighbour on to its larger
    neighbours, then to its smaller ones. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b"))
    while not _settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")
        )
        edges = cut_lineage(small.select("e.a", "e.b").where("a > b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of records in one block with the first record they are connected to, by ``percent`` Jaccard similarity."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    if n == 2:  # most groups are pairs
        shared = len(np.intersect1d(*sets, assume_unique=True))
        alike = int(100 * shared >= percent * (sizes.sum() - shared))
        return ids[1 : 1 + alike], ids[:alike]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = np.bincount(codes, minlength=len(values)) > 1
    keep = shared[codes]
    codes, owner = (np.cumsum(shared) - 1)[codes[keep]], owner[keep]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for begin in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(codes, [begin, begin + width])
        present = np.zeros((n, width), dtype=np.float32)
        present[owner[low:high], codes[low:high] - begin] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(alike, True)
    label = np.arange(n)
    while True:
        nearest = np.where(alike, label[None, :], n).min(axis=1)
        if (nearest == label).all():
            break
        label = nearest
    other = np.flatnonzero(label != np.arange(n))
    return ids[other], ids[label[other]]


def stored_sets(items: pa.Array) -> list[np.ndarray]:
    """Sets that were stored as the bytes of their distinct 64-bit hashes."""
    return [np.frombuffer(item, dtype=np.int64) for item in items.to_pylist()]


SetsOf = Callable[[pa.Array], list[np.ndarray]]


def _compare(dealt: DataFrame, percent: int, sets_of: SetsOf) -> DataFrame:
    """Links (``root``, ``a``, ``b``) among the records (``id``, ``items``) of every ``cell`` of a group ``root``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []

        def close() -> pa.RecordBatch:
            a, b = _linked(np.array(ids, dtype=np.int64), sets, percent)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(a), current[0])), pa.array(a), pa.array(b)], ["root", "a", "b"])

        for batch in textkit.slices(batches, "items"):
            columns = [batch.column(name).to_pylist() for name in ("root", "cell", "id")]
            for root, cell, identity, items in zip(*columns, sets_of(batch.column("items")), strict=True):
                if (root, cell) != current:
                    if len(ids) > 1:
                        yield close()
                    current, ids, sets = (root, cell), [], []
                ids.append(identity)
                sets.append(items)
        if len(ids) > 1:
            yield close()

    cells = dealt.select("root", F.col("cell").cast("long").alias("cell"), "id", "items")
    return cells.repartition("root", "cell").sortWithinPartitions("root", "cell").mapInArrow(compare, "root long, a long, b long")


def _blocks(records: Column, size: Column) -> Column:
    return F.greatest(F.ceil(records / BLOCK_RECORDS), F.ceil(size / BLOCK_BYTES)).cast("long")


def confirm(groups: DataFrame, records: DataFrame, percent: int, sets_of: SetsOf = stored_sets) -> DataFrame:
    """Links between records of one candidate group whose full sets are at least ``percent`` similar (Jaccard).

    ``groups`` has ``id`` and ``root``; ``records`` has ``id`` and ``items``, from which ``sets_of`` makes each record's
    distinct 64-bit hashes where they are compared, so short texts can travel instead of their larger sets.

    A group that fits a block is compared in full. A larger one is dealt into blocks, which all hold the same few pivots;
    near copies of one text are connected through these, at a cost that grows with their number and not its square. Only
    what this leaves apart from the group's largest part is then compared with the whole group, so no link between parts is missed.
    Returns ``a``, ``b``: enough of the links to connect what they connect.
    """
    whole = cut_lineage(records.join(groups, "id").select("root", "id", "items", F.octet_length("items").alias("size")))
    sizes = whole.groupBy("root").agg(F.count("*").alias("n"), _blocks(F.count("*"), F.sum("size")).alias("blocks"))
    large = cut_lineage(sizes.where("blocks > 1"))
    if large.isEmpty():
        return _compare(whole.withColumn("cell", F.lit(0)), percent, sets_of).select("a", "b")

    dealt = whole.join(bounded_broadcast(large, BROADCAST_GROUPS), "root", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pivot = F.pmod(F.xxhash64("id", F.lit("pivot")), F.col("n")) < PIVOTS
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = dealt.withColumn("cell", F.explode(F.when(pivot, everywhere).otherwise(F.array(own))))
    links = cut_lineage(_compare(first, percent, sets_of))

    found = components(links.join(bounded_broadcast(large.select("root"), BROADCAST_GROUPS, large), "root", "left_semi"))
    parts = dealt.where("blocks > 1").join(found.withColumnRenamed("root", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    counts = parts.groupBy("root", "part").agg(F.count("*").alias("records"), F.sum("size").alias("bytes"))
    apart = counts.groupBy("root").agg(
        F.max(F.struct("records", "part", "bytes")).alias("main"), F.sum("records").alias("records"), F.sum("bytes").alias("bytes")
    )
    apart = apart.where("records > main.records").select(
        "root", "main.part", _blocks(F.col("records") - F.col("main.records"), F.col("bytes") - F.col("main.bytes")).alias("others")
    )
    apart = cut_lineage(apart.withColumnRenamed("part", "main"))
    rest = parts.join(bounded_broadcast(apart, BROADCAST_GROUPS), "root")
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("others") - 1), lambda row: row * F.col("blocks") + own)
    row = F.pmod(F.xxhash64("id"), F.col("others"))
    along = F.transform(everywhere, lambda column: row * F.col("blocks") + column)
    second = rest.withColumn("cell", F.explode(F.when(F.col("part") == F.col("main"), across).otherwise(F.array_union(across, along))))
    return links.union(_compare(second, percent, sets_of)).select("a", "b")
