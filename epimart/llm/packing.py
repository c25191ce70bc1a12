"""Best-fit packing of documents into fixed-length training sequences, under conflicts.

Documents longer than a sequence are cut: full pieces are sequences of their own, and the rest is packed like a short
document. Pieces go, longest first, to the fullest sequence that still has room and holds neither their duplicate
cluster nor too many documents of their source. Open sequences are kept by the room they have left and carry bitmaps
of their sources and clusters; the search moves on to the next larger room until one is compatible.

Documents are dealt at random into parts of about ``PART_ROWS``, each packed by one task, so the work grows with the
table and the loss at the edge of a part stays far below a percent.

Defined cases: a document without words belongs to no sequence (``sequence_id`` null). A null source or cluster conflicts
with nothing. Repeated rows are packed one by one, and conflict as one cluster. An empty table gives an empty result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import near_duplicates
from epimart.session import cut_lineage

PART_ROWS = 8192


class Sequences:
    """Open sequences of one part, by the room left in them."""

    def __init__(self, capacity: int, per_source: int) -> None:
        self.capacity = capacity
        self.rooms = 0  # bit r is set while some sequence has room for r more words
        self.with_room: dict[int, list[int]] = {}
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []  # bitmap k has the sources that a sequence holds more than k times
        self.per_source = per_source
        self.count: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible sequence, or a new one; returns the sequence and the slot in it."""
        ahead = self.rooms >> size
        room = size - 1
        while ahead:
            step = (ahead & -ahead).bit_length()
            room, ahead = room + step, ahead >> step
            for i, sequence in enumerate(self.with_room[room]):
                if not (self.clusters[sequence] & cluster or self.sources[sequence][-1] & source):
                    del self.with_room[room][i]
                    if not self.with_room[room]:
                        self.rooms ^= 1 << room
                    return self._put(sequence, room - size, source, cluster)
        self.clusters.append(0)
        self.sources.append([0] * self.per_source)
        self.count.append(0)
        return self._put(len(self.count) - 1, self.capacity - size, source, cluster)

    def _put(self, sequence: int, room: int, source: int, cluster: int) -> tuple[int, int]:
        self.clusters[sequence] |= cluster
        held = self.sources[sequence]
        for k in range(self.per_source):
            held[k], source = held[k] | source, held[k] & source
        if room:
            self.with_room.setdefault(room, []).append(sequence)
            self.rooms |= 1 << room
        self.count[sequence] += 1
        return sequence, self.count[sequence] - 1


def pack(docs: DataFrame, size: Column, source: Column, cluster: Column, capacity: int = 2048, per_source: int = 2) -> DataFrame:
    """Pack documents (``doc_id``) of ``size`` words into sequences of ``capacity`` words.

    A sequence holds at most one document of a ``cluster`` and ``per_source`` of a ``source``. Returns a row for each
    piece: ``doc_id``, ``first_word``, ``n_words``, ``sequence_id``, ``slot`` (order within the sequence).
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.cast("long").alias("size"), F.xxhash64(source).alias("source"), F.xxhash64(cluster).alias("cluster"), source.isNull().alias("free"), cluster.isNull().alias("alone"))
    parts = max(1, -(-docs.count() // PART_ROWS))
    full = F.floor(F.col("size") / capacity)
    begins = F.when(F.col("size") > 0, F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(capacity).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    pieces = slim.withColumn("part", F.floor(F.rand(17) * parts).cast("int")).withColumn("full", full)
    pieces = pieces.withColumn("first_word", F.explode(begins)).withColumn("n_words", F.least(F.lit(capacity), F.col("size") - F.col("first_word")))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", "doc_id", "first_word"], ascending=[False, True, True], kind="stable")
        sequences = Sequences(capacity, per_source)
        bits: list[dict[int, int]] = [{}, {}]
        again = set(rows.cluster[rows.cluster.duplicated()])
        placed = []
        for n_words, source_key, cluster_key, free, alone in zip(rows.n_words, rows.source, rows.cluster, rows.free, rows.alone, strict=True):
            if not n_words:
                placed.append((None, None))
                continue
            source_bit = 0 if free or n_words == capacity else 1 << bits[0].setdefault(source_key, len(bits[0]))
            cluster_bit = 0 if alone or cluster_key not in again else 1 << bits[1].setdefault(cluster_key, len(bits[1]))
            sequence, slot = sequences.place(n_words, source_bit, cluster_bit)
            placed.append((int(rows.part.iat[0]) << 32 | sequence, slot))
        found = pd.DataFrame(placed, columns=["sequence_id", "slot"], index=rows.index).astype("Int64")
        return pd.concat([rows[["doc_id", "first_word", "n_words"]], found], axis=1)

    return pieces.groupBy("part").applyInPandas(fill, "doc_id long, first_word long, n_words long, sequence_id long, slot long")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``, ``source``) by their words; equal texts are one duplicate cluster."""
    return pack(docs, word_count(docs["text"]), docs["source"], docs["text"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences of all documents of the folder; near duplicates never share one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    same = near_duplicates.text_components(docs).withColumnsRenamed({"doc_id": "_doc", "version": "_version"})
    slim = docs.select(F.col("doc_id").cast("long"), "source", word_count(docs["text"]).alias("size"), F.xxhash64("text").alias("version"))
    joined = slim.join(same, slim["doc_id"].eqNullSafe(same["_doc"]) & (slim["version"] == same["_version"]), "left")
    placed = cut_lineage(joined.select("doc_id", "source", "size", "component"))  # parts are dealt by row order
    return pack(placed, placed["size"], placed["source"], placed["component"])
