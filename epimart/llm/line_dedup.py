"""Fuzzy line deduplication: of every group of near-equal lines in a corpus, one line stays.

1. Every line that is not blank becomes the set of its eight-character shingles (a shorter line is one shingle), and
   is sketched; each band of the sketch is a candidate key.
2. Candidates are confirmed on their full shingle sets and followed to components (``linking``). Equal lines share an
   id, so copies of a line are compared once.
3. The first line of each component, by ``doc_id``, then text, then position, stays where it is. The others go.

Defined cases: a null text stays null; blank lines stay; a text none of whose lines goes is returned unchanged; a text
that loses every line becomes empty. Rows that repeat both ``doc_id`` and text are one document and keep the same
lines. A null ``doc_id`` comes after all others. Other columns pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import linking, sketching, textkit
from epimart.session import bounded_broadcast, cut_lineage

SHINGLE = 8
#: 12 bands of 5 coordinates find a pair of 80 % similarity with a chance of 99 %, and one of 85 % with 99.8 %.
BANDS, ROWS = 12, 5
BLOCK_CHARACTERS = 400_000
#: The largest tables of candidate lines and of changed documents that are sent to every executor.
BROADCAST_ROWS = 1_000_000


def _lines(texts: pa.Array) -> Iterator[tuple[int, int, textkit.Words]]:
    """Character shingles of all lines of ``texts``, in blocks of lines ``first:last`` in reading order."""
    points = np.frombuffer("\n".join(t or "" for t in texts.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    breaks = np.flatnonzero(points == 10)
    starts, ends = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(points)]))
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_CHARACTERS, "right")))
        block = points[starts[first] : ends[last - 1]]
        yield first, last, _character_shingles(block[block != 10], ends[first:last] - starts[first:last])
        first = last


def _character_shingles(points: np.ndarray, lengths: np.ndarray) -> textkit.Words:
    base = 0x9E3779B97F4A7C15
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    rolling = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    single = rolling
    width = 1
    while width < SHINGLE:
        rolling = rolling[: max(len(rolling) - width, 0)] * np.uint64(pow(base, width, 1 << 64)) + rolling[width:]
        width *= 2
    counts = np.where(lengths >= SHINGLE, lengths - SHINGLE + 1, np.minimum(lengths, 1))
    out = np.concatenate(([0], np.cumsum(counts)))
    items = np.zeros(out[-1], dtype=np.uint64)
    long = np.repeat(lengths >= SHINGLE, counts)
    position = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    items[long] = textkit.mix(rolling[position[long]])
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE))
    if len(short):
        total = lengths[short].astype(np.uint64)
        for k in range(SHINGLE - 1):
            here = lengths[short] > k
            total[here] = total[here] * np.uint64(base) + single[bounds[short[here]] + k]
        items[out[short]] = textkit.mix(total)
    return textkit.Words(items, out)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate keys of the lines of ``text``, whose ids are in ``ids`` (null for a blank line)."""
    for batch in textkit.slices(batches, "text"):
        ids = batch.column("ids").flatten()
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy()
        for first, last, lines in _lines(batch.column("text")):
            once = np.unique(np.where(known[first:last], ids[first:last], 0), return_index=True)[1]
            once = once[known[first:last][once]]
            once.sort()
            counts = np.diff(lines.bounds)[once]
            bounds = np.concatenate(([0], np.cumsum(counts)))
            items = lines.hashes
            if len(once) < last - first:
                items = items[np.arange(bounds[-1]) + np.repeat(lines.bounds[once] - bounds[:-1], counts)]
            table = sketching.new_sketch(len(once), BANDS * ROWS)
            sketching.fill(table, items, bounds)
            keys = sketching.band_keys(table, BANDS, ROWS).reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(ids[first:last][once], BANDS))], ["key", "id"])


def _shingle_sets(lines: pa.Array) -> list[np.ndarray]:
    found = []
    for _, _, shingles in _lines(lines):
        sets = textkit.distinct(shingles)
        found += [sets.hashes[a:b] for a, b in zip(sets.bounds[:-1], sets.bounds[1:], strict=True)]
    return found


def _blank(text: Column) -> Column:
    """Whether a text holds white space only, such as the end of a Windows line."""
    rest = F.trim(text)
    return (rest == "") | ((rest < "!") & (F.btrim(rest, F.lit(" \t\r\n\f\v")) == ""))  # trimming more than spaces is slow


def _line_ids(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.when(~_blank(line), F.xxhash64(line)))


def dedup_lines(docs: DataFrame, percent: int = 80, keep_emptied: bool = True) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with later copies of near-equal lines taken out of the text.

    Without ``keep_emptied``, documents that lose all their lines but blank ones go.
    """
    text = docs["text"]
    whole = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.coalesce(docs["doc_id"].cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64(text).alias("version"),
        F.split(text, "\n", -1).alias("lines"),
        text.alias("text"),
    )
    with_ids = whole.where("text is not null").withColumn("ids", _line_ids(F.col("lines")))
    places = cut_lineage(with_ids.select("doc", "version", "ids"))
    n_lines = places.agg(F.sum(F.size("ids"))).first()[0] or 0
    parts = 1 + n_lines * BANDS // linking.KEYS_AT_ONCE
    places = places.select("doc", "version", F.posexplode("ids").alias("at", "id")).where("id is not null")

    keys = with_ids.select("text", "ids").mapInArrow(lambda batches: linking.pack(_sketch(batches), parts), "part long, keys binary, ids binary")
    groups = cut_lineage(linking.components(linking.packed_links(keys, parts)))
    candidates = with_ids.select(F.explode(F.arrays_zip("ids", "lines")).alias("x")).select(F.col("x.ids").alias("id"), F.col("x.lines").alias("line"))
    candidates = candidates.join(bounded_broadcast(groups.select("id"), BROADCAST_ROWS), "id").groupBy("id").agg(F.first("line").alias("items"))
    links = linking.confirm(groups, candidates, percent, _shingle_sets)
    found = linking.components(links)

    place = F.struct("doc", "version", "at")
    named = places.join(bounded_broadcast(found, BROADCAST_ROWS), "id", "left").select(
        F.coalesce("root", "id").alias("component"), place.alias("place")
    )
    first = named.groupBy("component").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = bounded_broadcast(cut_lineage(first), BROADCAST_ROWS)
    gone = named.join(first, "component").where("place > first").groupBy("place.doc", "place.version").agg(F.collect_set("place.at").alias("gone"))
    gone = cut_lineage(gone)

    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    shorter = F.array_join(F.transform(kept, lambda at: F.element_at("lines", at + 1)), "\n")
    rebuilt = whole.join(bounded_broadcast(gone, BROADCAST_ROWS), ["doc", "version"], "left").select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(shorter).alias("text"), F.col("gone").isNotNull().alias("changed")
    )
    if not keep_emptied:
        rebuilt = rebuilt.where(~(F.col("changed") & _blank(F.col("text"))))
    return rebuilt.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its text after line deduplication, and its counts of lines before and after."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    count = F.when(F.col("text").isNull() | (F.col("text") == ""), 0).otherwise(F.size(F.split("text", "\n", -1)))
    return dedup_lines(docs.select("doc_id", "text", count.alias("n_lines"))).select("doc_id", "n_lines", count.alias("n_kept"), "text")
