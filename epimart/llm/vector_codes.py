"""Short codes for embeddings: every part of a vector is replaced by the number of the nearest entry of a codebook.

A vector is cut into equal parts, each with a codebook of its own. The codebooks start from the first vectors and are
moved to the mean of the parts nearest to them, for a few rounds over the whole table. Tasks add up the parts of every
entry, so that only sums of the codebooks' size leave them.

The nearest entry is found through a grid. The first part that falls into a grid cell settles which entries can be
nearest anywhere in that cell: all but those whose smallest distance to the cell is above the largest distance of some
other entry. Later parts of the cell are compared with these entries only. Results are exact.

Defined cases: rows without a vector, or with a null or non-finite component, are left out. Vectors of unequal length
count as filled up with zeros, also to a whole number of parts. Repeated ids are coded one by one. With fewer vectors
than entries, the codebooks are smaller. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm.textkit import mix
from epimart.llm.vectors import quantized, usable, widest
from epimart.session import bounded_broadcast, cut_lineage

#: Cells that one task remembers for each part; beyond that it starts to remember anew.
REMEMBERED_CELLS = 1 << 16
#: Label totals are broadcast to the coded rows up to this number.
LABEL_ROWS = 1_000_000


class Grid:
    """The nearest entries of one codebook, with the candidates of every grid cell seen so far."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.side = max(1, int(entries.std() / 2))  # a cell is well below the distance between entries
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self.candidates = np.zeros((0, len(self.entries)), bool)

    def _learn(self, keys: np.ndarray, cells: np.ndarray) -> None:
        """Remember the entries that no other entry beats everywhere in a cell."""
        kept = []
        for part in np.array_split(cells, len(cells) // 4096 + 1):
            low = part[:, None, :] * self.side
            high = low + self.side - 1
            outside = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
            across = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
            kept.append((outside**2).sum(2) <= (across**2).sum(2).min(1, keepdims=True))
        order = np.argsort(np.concatenate([self.keys, keys]))
        self.keys = np.concatenate([self.keys, keys])[order]
        self.cells = np.concatenate([self.cells, cells])[order]
        self.candidates = np.concatenate([self.candidates, *kept])[order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part (the lowest of equally near ones) and its squared distance."""
        cells = parts // self.side
        keys = np.zeros(len(parts), np.uint64)
        for column in cells.T:
            keys = mix(keys + column.view(np.uint64))
        found, first, cell_of = np.unique(keys, return_index=True, return_inverse=True)
        new = ~np.isin(found, self.keys)
        if new.any():
            if len(self.keys) + new.sum() > REMEMBERED_CELLS:
                self.forget()
                new[:] = True
            self._learn(found[new], cells[first[new]])
        at = np.searchsorted(self.keys, found)[cell_of]
        candidates = self.candidates[at]
        candidates[(self.cells[at] != cells).any(1)] = True  # another cell with the same hash
        row, entry = np.nonzero(candidates)
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(1)
        starts = np.searchsorted(row, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts)
        hits = np.flatnonzero(distance == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(parts)))]], least


def _cut(column: pa.Array, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vectors' parts, by part and vector."""
    size = codebooks[0].shape[1]
    whole = quantized(column, size * len(codebooks))
    return np.ascontiguousarray(whole.reshape(len(column), len(codebooks), size).swapaxes(0, 1))


def _improved(rows: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Move every entry to the rounded-down mean of the parts nearest to it; unused entries stay."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in codebooks]
        sums = [np.zeros_like(book) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        for batch in batches:
            if not batch.num_rows:
                continue
            for i, parts in enumerate(_cut(batch.column("vector"), codebooks)):
                entry, _ = grids[i].nearest(parts)
                np.add.at(sums[i], entry, parts)
                counts[i] += np.bincount(entry, minlength=len(counts[i]))
        for i, total in enumerate(sums):
            entry, place = np.nonzero(np.repeat(counts[i][:, None] > 0, total.shape[1], axis=1))
            columns = [np.full(len(entry), i), entry, place, total[entry, place], counts[i][entry]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total", "n"])

    sums = rows.select("vector").mapInArrow(add_up, "part long, entry long, place long, total long, n long")
    moved = [book.copy() for book in codebooks]
    # one row for every number of the codebooks
    for part, entry, place, total, n in sums.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n")).collect():
        moved[part][entry, place] = total // n
    return moved


def train_codebooks(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> list[np.ndarray]:
    """One codebook for each part of the usable vectors (``vec_id``, ``vector``), starting from the smallest ids."""
    size = -(-widest(rows, "vector") // parts)
    first = rows.orderBy("vec_id", "vector").limit(entries).toArrow()
    start = quantized(first.column("vector").combine_chunks(), size * parts) if len(first) else np.zeros((0, 0), np.int64)
    codebooks = [start[:, i * size : (i + 1) * size] for i in range(parts)]
    for _ in range(rounds if len(first) and size else 0):
        codebooks = _improved(rows, codebooks)
    return codebooks


def encode(rows: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vec_id`` and ``label`` of every vector with its ``code``, one byte for each part, and its squared ``error``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in codebooks if book.size]
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.zeros((batch.num_rows, len(codebooks)), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            if grids:
                for i, parts in enumerate(_cut(batch.column("vector"), codebooks)):
                    codes[:, i], distance = grids[i].nearest(parts)
                    error += distance
            column = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), column, pa.array(error)], ["vec_id", "label", "code", "error"]
            )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"
    return rows.select("vec_id", "label", "vector").mapInArrow(code, schema)


def decode(codes: pd.Series, codebooks: list[np.ndarray]) -> np.ndarray:
    """The vectors that codes stand for, in steps of 1/256."""
    picked = np.stack([np.frombuffer(code, np.uint8) for code in codes])
    return np.concatenate([book[picked[:, i]] for i, book in enumerate(codebooks)], axis=1)


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all numbers of the codebooks as text, separated by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding of the folder, its error, and the error summed over its label."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    rows = table.select("vec_id", "label", F.col("embedding").alias("vector")).where(usable(F.col("embedding")))
    codebooks = train_codebooks(rows)
    coded = cut_lineage(encode(rows, codebooks))
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    joined = coded.join(bounded_broadcast(totals, LABEL_ROWS), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
