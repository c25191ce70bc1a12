"""How likely texts are, by a log-bilinear language model learned from a corpus.

The model predicts a word from the two before it. The most frequent words count on their own; all others are grouped by
their last letters, which tell languages and word forms apart, and share their group's probability by their counts. Each
word or group has one vector as context and one as target. A context's vectors, turned by one matrix for each position,
add up to a prediction, and a target scores its product with it. Noise-contrastive estimation learns the vectors: the model
tells the words of the corpus from words drawn by frequency. Every task learns from all its texts, and the tasks' vectors
are averaged a few times on the way.

Scores of both context positions are kept as matrices, so one matrix product gives the sum over all targets for every
possible context, and with it exact, normalised probabilities.

Word counts cover the whole corpus. Frequent words, of which there is a fixed number, are looked up in the tasks. All
others are rare, so joining them with their counts puts no large group into one task.

Defined cases: a null text is empty, and an empty text is an end alone. Repeated ids are scored one by one. Without
training texts, every text has the same chance for each of its words. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm.textkit import SPACED, as_bytes, hash_words, mix, slices
from epimart.session import cut_lineage

#: Words that the model knows on their own, and groups of all others.
OWN_WORDS, GROUPS = 1024, 256
#: Words whose counts every task holds, at most.
FREQUENT_WORDS = 1 << 16
#: Length of the vectors.
SIZE = 24
#: Times that the tasks' vectors are averaged; each time they have read another part of the corpus.
ROUNDS = 3
#: Places learned from at once, and noise words they are told from.
PLACES, NOISE = 1024, 64
RATE = 0.1
#: The word that ends every text, and stands before its first word.
END = np.uint64(1)


@dataclass
class Tokens:
    """Words and ends of a batch of texts in reading order, each with its group; ``bounds`` as in ``Words``."""

    words: np.ndarray
    groups: np.ndarray
    bounds: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    words = hash_words(column)
    data, offsets = as_bytes(column)
    data = data[offsets[0] : offsets[-1]]
    inside = np.concatenate([SPACED[data], [False]])
    begins = np.zeros(len(inside), dtype=bool)
    begins[offsets[:-1] - offsets[0]] = True
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | begins[1:]))
    before = np.where((last > 0) & inside[last - 1] & ~begins[last], data[last - 1], 0) if len(last) else last
    letters = (data[last] | 0x20).astype(np.uint64) << np.uint64(8) | (before | 0x20).astype(np.uint64)
    groups = (mix(letters) % np.uint64(GROUPS)).astype(np.int64)
    ends = words.bounds[1:]
    bounds = words.bounds + np.arange(len(words.bounds))
    return Tokens(np.insert(words.hashes, ends, END), np.insert(groups, ends, 0), bounds)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each ``word`` (its hash) occurs in ``text``, ends included, and its group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16 << 20):
            found = tokens(batch.column("text"))
            word, first, n = np.unique(found.words, return_index=True, return_counts=True)
            columns = [word.view(np.int64), found.groups[first], n]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["word", "group", "n"])

    counted = texts.select("text").mapInArrow(count, "word long, group long, n long")
    return counted.groupBy("word").agg(F.min("group").alias("group"), F.sum("n").alias("n"))


class Vocabulary:
    """The corpus counts that every task needs; their size does not depend on the corpus."""

    def __init__(self, counts: DataFrame) -> None:
        step = F.floor(8 * F.log2("n"))  # words by how often they occur, in less than 512 steps
        least, total = 0, 0
        for at_least, words in counts.groupBy(step).count().orderBy(F.desc(step)).collect():
            if (total := total + words) > FREQUENT_WORDS:
                least = at_least + 1
                break
        frequent = counts.where(step >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
        word, group, n = (frequent[c].to_numpy() for c in ("word", "group", "n"))
        word = word.view(np.uint64)
        own = np.concatenate([[END], word[word != END][: OWN_WORDS - 1]])
        known = np.union1d(word, own)
        at = np.searchsorted(known, word)
        self.words = known
        self.counts = np.zeros(len(known), np.int64)
        self.counts[at] = n
        self.classes = np.full(len(known), -1)
        self.classes[np.searchsorted(known, own)] = np.arange(len(own))
        totals = counts.groupBy("group").agg(F.sum("n"), F.count("*")).collect()  # one row a group
        tokens_of, words_of = np.zeros(GROUPS, np.int64), np.zeros(GROUPS, np.int64)
        for g, total, distinct in totals:
            tokens_of[g], words_of[g] = total, distinct
        self.tokens, self.distinct = int(tokens_of.sum()), int(words_of.sum())
        apart = self.classes[at] >= 0
        np.subtract.at(tokens_of, group[apart], n[apart])
        np.subtract.at(words_of, group[apart], 1)
        #: What the counts of a group's words add up to, with one more for each word and for one unseen word.
        self.shares = np.concatenate([np.ones(len(own)), tokens_of + words_of + 1.0])
        own_counts = self.counts[np.searchsorted(known, own)]
        self.noise = np.concatenate([own_counts, tokens_of]) + 1.0
        self.noise /= self.noise.sum()
        self.first_group = len(own)

    def look_up(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The class of every token, and its place among the frequent words (-1 for others)."""
        at = np.minimum(np.searchsorted(self.words, found.words), len(self.words) - 1)
        at = np.where(self.words[at] == found.words, at, -1)
        own = np.where(at >= 0, self.classes[at], -1)
        return np.where(own >= 0, own, found.groups + self.first_group), at


def contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places before every token; before a text, there are ends."""
    one, two = np.zeros_like(classes), np.zeros_like(classes)
    one[1:], two[2:] = classes[:-1], classes[:-2]
    one[bounds[:-1]] = two[bounds[:-1]] = 0
    return one, two


class Model:
    """Vectors of contexts and targets, a matrix for each context position, and how likely each target is at all."""

    def __init__(self, noise: np.ndarray) -> None:
        rng = np.random.default_rng(7)
        self.noise = np.log(noise).astype(np.float32)
        self.context = rng.normal(0, 0.3, (len(noise), SIZE)).astype(np.float32)
        self.target = np.zeros_like(self.context)
        self.turns = np.stack([np.eye(SIZE), np.eye(SIZE) / 2]).astype(np.float32)
        self.bias = self.noise.copy()

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.target, self.turns, self.bias]

    def numbers(self) -> np.ndarray:
        """All parameters as rows of ``SIZE`` numbers."""
        flat = np.concatenate([part.ravel() for part in self.parts()])
        return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)

    def set_numbers(self, rows: np.ndarray) -> None:
        flat, at = rows.ravel(), 0
        for part in self.parts():
            part[...] = flat[at : at + part.size].reshape(part.shape)
            at += part.size

    def probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logarithms: every target's score after a class one place before, and two; the sum for every pair of classes."""
        one, two = ((self.context @ turn @ self.target.T).astype(np.float64) for turn in self.turns)
        two += self.bias
        top_one, top_two = one.max(1, keepdims=True), two.max(1, keepdims=True)
        sums = np.exp(one - top_one) @ np.exp(two - top_two).T
        return one, two, np.log(sums) + top_one + top_two.T


class Learner:
    """Noise-contrastive estimation in small steps, slower for numbers that have moved much."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.moved = [np.full_like(part, 0.1) for part in model.parts()]
        self.rng = np.random.default_rng(11)
        self.reach = np.cumsum(np.exp(model.noise.astype(np.float64)))

    def _step(self, part: int, rows: np.ndarray | slice, slope: np.ndarray) -> None:
        self.moved[part][rows] += slope**2
        self.model.parts()[part][rows] += RATE * slope / np.sqrt(self.moved[part][rows])

    def _step_rows(self, part: int, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Add up the slopes of equal rows, then move these rows."""
        order = np.argsort(rows, kind="stable")
        different = np.flatnonzero(np.diff(rows[order], prepend=-1))
        self._step(part, rows[order][different], np.add.reduceat(slopes[order], different))

    def learn(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> None:
        m = self.model
        noise = np.minimum(np.searchsorted(self.reach, self.rng.random(NOISE)), len(self.reach) - 1)
        chance = m.noise + np.float32(np.log(NOISE))
        first, second = m.context[one], m.context[two]
        guess = first @ m.turns[0] + second @ m.turns[1]
        hit = 1 / (1 + np.exp((guess * m.target[target]).sum(1) + m.bias[target] - chance[target]))
        miss = -1 / (1 + np.exp(chance[noise] - m.bias[noise] - guess @ m.target[noise].T))
        scale = np.float32(len(target) ** -0.5)
        slope = (hit[:, None] * m.target[target] + miss @ m.target[noise]) * scale
        rows = np.concatenate([target, noise])
        self._step_rows(1, rows, np.concatenate([hit[:, None] * guess, miss.T @ guess]) * scale)
        self._step_rows(3, rows, np.concatenate([hit, miss.sum(0)]) * scale)
        self._step_rows(0, np.concatenate([one, two]), np.concatenate([slope @ m.turns[0].T, slope @ m.turns[1].T]))
        self._step(2, slice(None), np.stack([first.T @ slope, second.T @ slope]))


def train(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Learn from every ``text`` once."""
    model = Model(vocabulary.noise)
    fields = [f"p{i}" for i in range(SIZE)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, seen = Learner(model), 0
        for batch in slices(batches, "text"):
            found = tokens(batch.column("text"))
            classes, _ = vocabulary.look_up(found)
            one, two = contexts(classes, found.bounds)
            order = learner.rng.permutation(len(classes))
            for begin in range(0, len(order), PLACES):
                part = order[begin : begin + PLACES]
                learner.learn(one[part], two[part], classes[part])
            seen += len(classes)
        if seen:
            rows = model.numbers().astype(np.float64) * seen
            columns = [np.arange(len(rows)), np.full(len(rows), seen), *rows.T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["row", "seen", *fields])

    for turn in range(ROUNDS):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        learned = part.select("text").mapInArrow(learn, "row long, seen long, " + ", ".join(f"{f} double" for f in fields))
        sums = learned.groupBy("row").agg(F.sum("seen").alias("seen"), *[F.sum(f).alias(f) for f in fields]).orderBy("row").toArrow()
        if len(sums):  # one row for every row of the model
            model.set_numbers(np.stack([sums.column(f).to_numpy() for f in fields], axis=1) / sums.column("seen").to_numpy()[:, None])
    return model


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """Add to ``docs`` (with ``text``, which is dropped) the number of tokens and known tokens, and two logarithms to base 10.

    ``base_score`` comes from the words' counts alone, ``score`` from the model.
    """
    kept = [c for c in docs.columns if c != "text"]
    total = vocabulary.tokens + vocabulary.distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_score, two_score, sums = model.probabilities()
        weight = np.log10(vocabulary.counts + 1.0)
        share = np.log10(vocabulary.shares)
        for batch in slices(batches, "text"):
            found = tokens(batch.column("text"))
            classes, at = vocabulary.look_up(found)
            one, two = contexts(classes, found.bounds)
            chance = (one_score[one, classes] + two_score[two, classes] - sums[one, two]) / np.log(10) - share[classes]
            frequent = at >= 0
            count = np.where(frequent, weight[at], 0)  # counts of other words are added by a join
            chance += np.where(classes >= vocabulary.first_group, count, 0)
            n = np.diff(found.bounds)
            starts = found.bounds[:-1]
            rare = np.concatenate([[0], np.cumsum(~frequent)])[found.bounds]
            columns = [
                *map(batch.column, kept), pa.array(n), pa.array(np.add.reduceat(frequent & (vocabulary.counts[at] > 0), starts, dtype=np.int64)),
                pa.array(np.add.reduceat(count, starts) - n * np.log10(total)), pa.array(np.add.reduceat(chance, starts)),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(found.words[~frequent].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_tokens", "n_known", "base_score", "score", "rare"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in kept) + ", n_tokens long, n_known long, base_score double, score double, rare array<long>"
    partial = docs.select(*kept, "text").mapInArrow(score, schema)
    partial = cut_lineage(partial.withColumn("_row", F.monotonically_increasing_id()))
    words = partial.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    more = words.groupBy("_row").agg(F.sum(F.log10(F.col("n") + 1)).alias("_more"), F.count("*").alias("_known"))
    added = F.coalesce("_more", F.lit(0.0))
    return partial.join(more, "_row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + added).alias("base_score"), (F.col("score") + added).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document of the folder, by a model that has not seen a seventh of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    counts = cut_lineage(count_words(training))
    vocabulary = Vocabulary(counts)
    scored = score_texts(docs, counts, vocabulary, train(training, vocabulary))
    columns = ["n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score"]
    return scored.select("doc_id", "held_out", *columns)
