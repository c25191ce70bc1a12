"""Document fingerprints that add up: a multiset hash of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors modulo
a power of two. So the order of paragraphs does not matter, and a paragraph is inserted or deleted by adding or
subtracting its vector; no text has to be read again.

A vector has two parts. Four sums of the paragraph's hashes tell different multisets apart. The other numbers hold
120 counters, three to a word: the paragraph is cut into short pieces, and each piece counts in about half of the
counters, chosen by its hash. Around its mean each counter is a random projection of the pieces, so the cosine of two
fingerprints' counters estimates how much text the documents share.

Only DataFrame functions are used. Defined cases: a null text counts as empty; two empty texts are fully alike, an
empty and a non-empty one not at all. A text of over a million pieces makes counters run over into one another, which
changes the estimate but not equality.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epimart.llm.ranges import range_of

#: A piece: up to 40 characters of a sentence and the rest of the last word.
PIECE = r"[^.!?\n]{1,40}[^\s.!?\n]{0,40}"
SUMS = 4
HASHES = 2
COUNTER_BITS = 20
#: Bytes of text that one task pairs with their following texts, about.
TASK_BYTES = 64 << 20
_COUNTERS = 1 | 1 << COUNTER_BITS | 1 << 2 * COUNTER_BITS
_MODULUS = 1 << 3 * COUNTER_BITS
_LOW = (1 << COUNTER_BITS) - 1


def _sum(values: Column, of) -> Column:
    """Sum of ``of(value)``, each below the modulus, modulo the power of two."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: (total + of(value)).bitwiseAND(_MODULUS - 1))


def hashes_of(text: Column) -> Column:
    """Hashes of paragraphs and pieces: a struct whose fields ``vector_of`` adds up."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.filter(F.split(text, "\n", -1), lambda p: p != "")
    pieces = F.regexp_extract_all(text, F.lit(PIECE), 0)
    pieces = F.transform(pieces, F.trim)
    fields = [_hash_each(paragraphs, seed).alias(f"sum{seed}") for seed in range(SUMS)]
    fields += [_hash_each(pieces, seed).alias(f"piece{seed}") for seed in range(HASHES)]
    return F.struct(*fields)


def _hash_each(texts: Column, seed: int) -> Column:
    return F.transform(texts, lambda text: F.xxhash64(F.lit(seed), text))


def _count_in(shift: int, piece: Column) -> Column:
    """One in each of the three counters of a word that the piece's hash chooses."""
    return F.shiftrightunsigned(piece, shift).bitwiseAND(_COUNTERS)


def vector_of(hashes: Column) -> Column:
    """The fingerprint as an array: number of pieces, sums of paragraph hashes, words of three counters each."""
    words = [F.size(hashes["piece0"]).cast("long")]
    words += [_sum(hashes[f"sum{seed}"], lambda h: h.bitwiseAND(_MODULUS - 1)) for seed in range(SUMS)]
    for seed in range(HASHES):
        for shift in range(COUNTER_BITS):
            words.append(_sum(hashes[f"piece{seed}"], partial(_count_in, shift)))
    return F.array(*words)


def add(a: Column, b: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(_MODULUS - 1))


def subtract(a: Column, b: Column) -> Column:
    """Fingerprint of what is left when the paragraphs of ``b`` are taken out of ``a``."""
    return F.zip_with(a, b, lambda x, y: (x - y + _MODULUS).bitwiseAND(_MODULUS - 1))


def as_string(vector: Column) -> Column:
    """The fingerprint in base64, on one line."""
    digits = F.array_join(F.transform(vector, lambda word: F.lpad(F.hex(word), 16, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")


def _counters(vector: Column) -> Column:
    """The counters around their mean: positive where a counter was hit by more than half of the pieces."""
    words = F.slice(vector, SUMS + 2, HASHES * COUNTER_BITS)
    lanes = F.flatten(F.transform(words, lambda w: F.array(*[F.shiftrightunsigned(w, k * COUNTER_BITS).bitwiseAND(_LOW) for k in range(3)])))
    return F.transform(lanes, lambda count: (2 * count - vector[0]).cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column, counters_a: Column, counters_b: Column) -> Column:
    """Estimated share of common text of two fingerprints, 0 to 1; 1 for equal ones."""
    size = F.sqrt(_dot(counters_a, counters_a) * _dot(counters_b, counters_b))
    cosine = F.when(size > 0, _dot(counters_a, counters_b) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """``docs`` with ``next``: the struct of ``columns`` of the next row by descending ``doc_id``; the last row gets the first.

    Rows are dealt once, into ranges of ``doc_id``; the first row of each range is also sent to the range before it.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    bounds = docs.agg(F.percentile_approx(order, [k / parts for k in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else []
    placed = docs.withColumn("_order", order).withColumn("_tie", F.xxhash64("text"))
    placed = placed.withColumn("_part", range_of(F.col("_order"), sorted(set(bounds or []))))
    heads = docs.select(order.alias("_order")).groupBy(range_of(F.col("_order"), sorted(set(bounds or []))).alias("part")).agg(F.max("_order").alias("head"))
    heads = sorted((row["part"], row["head"]) for row in heads.collect())
    before = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    visits = docs.sparkSession.createDataFrame(before, "_order long, _to int")
    guests = placed.join(F.broadcast(visits), "_order").withColumn("_part", F.col("_to")).drop("_to")
    both = placed.withColumn("_guest", F.lit(0)).unionByName(guests.withColumn("_guest", F.lit(1))).repartition(parts, "_part")
    line = Window.partitionBy("_part").orderBy("_guest", F.desc("_order"), "_tie")
    return both.withColumn("next", F.lead(F.struct(*columns)).over(line)).where("_guest = 0").drop("_guest", "_part", "_order", "_tie")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose second half comes from the next document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.withColumn("hashes", hashes_of(F.col("text"))).select("doc_id", "text", vector_of(F.col("hashes")).alias("vector"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    paired = with_next(own, ["text", "vector"], parts).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(substring(text, 1, int(n_chars - n_chars div 2)), substring(next.text, 1, int(n_chars div 2)))")
    edited = paired.select("doc_id", "n_chars", "vector", F.col("next.vector").alias("next_vector"), edited.alias("edited"))
    hashed = edited.select("*", hashes_of(F.col("edited")).alias("hashes"))
    vectors = hashed.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "vector", "next_vector", vector_of(F.col("hashes")).alias("edited_vector"))
    names = ["vector", "edited_vector", "next_vector"]
    counted = vectors.select("*", *[_counters(F.col(c)).alias(f"{c}_counters") for c in names])
    own, changed, following = ((F.col(c), F.col(f"{c}_counters")) for c in names)
    return counted.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_string(own[0]).alias("fingerprint"),
        as_string(changed[0]).alias("edited_fingerprint"),
        likeness(own[0], changed[0], own[1], changed[1]).alias("near_edited"),
        likeness(own[0], following[0], own[1], following[1]).alias("near_next"),
    )
