"""Benchmark decontamination: find test items inside documents by windowed containment search.

A test item is far shorter than most documents, so the similarity of their whole shingle sets says nothing. Items are
therefore partitioned by size, and each document is cut into overlapping windows about as long as the items of each
partition. A window and an item it contains share a fair part of their shingles, so with ``HASHES`` hash functions
their smallest hashes agree in at least one. Such documents are then checked exactly: an item is found if the document
has at least ``percent`` of its word shingles. Items of a few shingles are looked up directly instead of by windows, and
an item with fewer words than a shingle is searched for as one whole sequence of words.

Defined cases: an item or document without words, or a null text, matches nothing. Repeated rows
each give their own result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import textkit

HASHES = 48
SMALLEST_WINDOW = 8
#: Items of at most so many shingles would be missed by some windows, so each of their shingles is looked up.
FEW_SHINGLES = 4
#: Test items searched for in one pass over the documents; more items take more passes.
ITEMS_A_PASS = 20_000

_FACTORS = textkit.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass
class ItemIndex:
    """Shingles of the items, and for each window size the smallest hashes of the items that belong to it.

    ``few`` holds the shingles of items that have only a few, ``short`` for each number of words the items that are shorter
    than a shingle: their hashes in ascending order, and the items.
    """

    shingles: np.ndarray
    item_of: np.ndarray
    sizes: np.ndarray
    smallest: dict[int, list[tuple[np.ndarray, np.ndarray]]]
    few: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _shingles(texts: pa.Array, words: int) -> textkit.Words:
    found = textkit.hash_words(texts)
    counts = np.diff(found.bounds)
    whole = textkit.hash_shingles(found, words)
    keep = np.repeat(counts >= words, np.diff(whole.bounds))
    return textkit.Words(whole.hashes[keep], np.concatenate(([0], np.cumsum(np.where(counts >= words, np.diff(whole.bounds), 0)))))


def build_index(texts: pa.Array, words: int) -> ItemIndex:
    sets = textkit.distinct(_shingles(texts, words))
    sizes = np.diff(sets.bounds)
    order = np.argsort(sets.hashes, kind="stable")
    window = SMALLEST_WINDOW * 2 ** np.ceil(np.log2(np.maximum(sizes, 1) / SMALLEST_WINDOW)).clip(0).astype(int)
    smallest = {}
    many = sizes > FEW_SHINGLES
    for size in np.unique(window[many]):
        mine = np.flatnonzero((window == size) & many)
        member = np.isin(sets.text_of, mine)
        begins = np.concatenate(([0], np.cumsum(sizes[mine])))[:-1]
        keys = []
        for factor in _FACTORS:
            lowest = np.unique(np.minimum.reduceat(sets.hashes[member] * factor, begins))
            mask = np.zeros(1 << 16, dtype=bool)
            mask[_slot(lowest)] = True
            keys.append((lowest, mask))
        smallest[int(size)] = keys
    few = np.unique(sets.hashes[~many[sets.text_of]])
    short, counts = {}, np.diff(textkit.hash_words(texts).bounds)
    for size in range(1, words):
        mine = np.flatnonzero(counts == size)
        if len(mine):
            hashes = _shingles(texts.take(pa.array(mine)), size).hashes
            ascending = np.argsort(hashes, kind="stable")
            short[size] = hashes[ascending], mine[ascending]
            sizes[mine] = 1
    return ItemIndex(sets.hashes[order], sets.text_of[order], sizes, smallest, few, short)


def _slot(values: np.ndarray) -> np.ndarray:
    """A spread-out 16-bit part of hashes that are all small, as the smallest of a window are."""
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)


def suspects(items: ItemIndex, found: textkit.Words) -> np.ndarray:
    """Positions of texts with a shingle of a small item, or a window that agrees with a larger one in a smallest hash."""
    counts = np.diff(found.bounds)
    blocks = -(-counts // SMALLEST_WINDOW)
    firsts = np.concatenate(([0], np.cumsum(blocks)))
    if not firsts[-1]:
        return np.zeros(0, dtype=np.int64)
    begins = np.repeat(found.bounds[:-1], blocks) + SMALLEST_WINDOW * (np.arange(firsts[-1]) - np.repeat(firsts[:-1], blocks))
    hit = np.zeros(len(counts), dtype=bool)
    if len(items.few):
        at = np.minimum(np.searchsorted(items.few, found.hashes), len(items.few) - 1)
        hit[found.text_of[items.few[at] == found.hashes]] = True
    for h, factor in enumerate(_FACTORS):
        level, text_of = np.minimum.reduceat(found.hashes * factor, begins), np.repeat(np.arange(len(counts)), blocks)
        per_text, size = blocks, SMALLEST_WINDOW
        while size <= max(items.smallest, default=0):
            if size in items.smallest:
                window = level.copy()
                same = text_of[1:] == text_of[:-1]
                window[:-1][same] = np.minimum(level[:-1][same], level[1:][same])
                lowest, mask = items.smallest[size][h]
                maybe = np.flatnonzero(mask[_slot(window)])
                at = np.minimum(np.searchsorted(lowest, window[maybe]), len(lowest) - 1)
                hit[text_of[maybe[lowest[at] == window[maybe]]]] = True
            ends = np.cumsum(per_text)
            halves = -(-per_text // 2)
            pair = np.repeat(ends - per_text, halves) + 2 * (np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves, halves))
            level, text_of = np.minimum.reduceat(level, pair), text_of[pair]
            per_text, size = halves, 2 * size
    return np.flatnonzero(hit)


def _indexes(items: DataFrame, words: int) -> Iterator[tuple[ItemIndex, pa.Array]]:
    """Indexes of the items, a bounded number in each, with their ``item_id``."""
    tests = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text"))
    passes = max(1, -(-tests.count() // ITEMS_A_PASS))
    for turn in range(passes):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).toArrow()
        index = build_index(part.column("text").combine_chunks(), words)
        if index.sizes.any():
            yield index, part.column("item_id").combine_chunks()


def _short_items(index: ItemIndex, texts: pa.Array) -> dict[int, set[int]]:
    """For each text that has items shorter than a shingle: these items."""
    found: dict[int, set[int]] = {}
    for size, (hashes, items) in index.short.items():
        runs = _shingles(texts, size)
        begin, end = np.searchsorted(hashes, runs.hashes, "left"), np.searchsorted(hashes, runs.hashes, "right")
        at = np.flatnonzero(end > begin)
        for text, first, last in set(zip(runs.text_of[at].tolist(), begin[at].tolist(), end[at].tolist(), strict=True)):
            found.setdefault(text, set()).update(items[first:last].tolist())
    return found


def _matches(index: ItemIndex, texts: pa.Array, words: int, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text that has items: its position, the items, and how many of their shingles it has."""
    found, short = _shingles(texts, words), _short_items(index, texts)
    large = set(suspects(index, found).tolist())
    for text in sorted(large | short.keys()):
        shared = np.zeros(len(index.sizes), dtype=np.int64)
        if text in large:
            own = np.unique(found.hashes[found.bounds[text] : found.bounds[text + 1]])
            at = np.minimum(np.searchsorted(own, index.shingles), len(own) - 1)
            shared = np.bincount(index.item_of[own[at] == index.shingles], minlength=len(index.sizes))
        shared[list(short.get(text, ()))] = 1
        hits = np.flatnonzero((100 * shared >= percent * index.sizes) & (index.sizes > 0))
        if len(hits):
            yield text, hits, shared[hits]


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Test items (``item_id``, ``text``) that documents (``doc_id``, ``text``) contain.

    Returns ``doc_id``, ``item_id``, ``n_shared`` (distinct shingles of the item that the document has; 1 for a shorter item) and
    ``containment`` (their share of the item's shingles).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id long, item_id long, n_shared long, containment double"
    found = [texts.mapInArrow(_search(index, names, words, percent), schema) for index, names in _indexes(items, words)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def _search(index: ItemIndex, names: pa.Array, words: int, percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textkit.slices(batches, "text", textkit.BLOCK_BYTES):
            for text, hits, shared in _matches(index, batch.column("text"), words, percent):
                doc = batch.column("doc_id").take(pa.array(np.full(len(hits), text)))
                columns = [doc, names.take(pa.array(hits)), pa.array(shared), pa.array(shared / index.sizes[hits])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "n_shared", "containment"])

    return search


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, less the rows whose text contains an item."""
    for index, _ in _indexes(items, words):
        docs = docs.where(~_contains(index, words, percent)(docs["text"]))
    return docs


def _contains(index: ItemIndex, words: int, percent: int):
    @F.arrow_udf("boolean")
    def contains(texts: pa.Array) -> pa.Array:
        found, done = np.zeros(len(texts), dtype=bool), 0
        for part in textkit.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", textkit.BLOCK_BYTES):
            for text, _, _ in _matches(index, part.column("text"), words, percent):
                found[done + text] = True
            done += part.num_rows
        return pa.array(found)

    return contains


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the folder that contain items of its benchmark."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
