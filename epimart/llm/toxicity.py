"""Toxicity scores by weak supervision.

Many cheap voters look at a text: each insult of a lexicon is one, and so are patterns such as shouting. Nobody says how
good they are. A generative label model estimates from their votes, and from a bounded sample of noisy labels, how
often each voter fires on toxic and on other texts, and how much voters repeat one another. Its posterior labels then
train a linear classifier on the votes and on the words of the whole text, so it also finds toxic texts without any word
of the lexicon. Words count by their beginnings, which inflected and compound forms share, and by how often they return.

Defined cases: a null or empty text casts no vote and gets the score of such texts. Without labels of both kinds the
lexicon alone starts the label model. Scores depend on the text only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import textkit
from epimart.session import cut_lineage

#: Insults in English, German, French and Spanish; each is a voter.
INSULTS = [
    "bastard", "bitch", "clown", "crap", "creep", "cretin", "degenerate", "despicable", "dimwit", "disgusting", "dumb",
    "dumbass", "filth", "freak", "garbage", "hideous", "idiot", "idiotic", "imbecile", "jerk", "loser", "moron", "moronic",
    "parasite", "pathetic", "pig", "psycho", "repulsive", "retard", "scum", "scumbag", "shit", "slut", "stupid", "trash",
    "vermin", "vile", "worthless",
    "arschloch", "dummkopf", "dreckig", "vollidiot",
    "connard", "crétin", "imbécile", "salaud",
    "estúpido", "gilipollas", "idiota", "imbécil",
]
PATTERNS = ["shouting", "exclaiming", "several insults"]
#: Most labelled texts that the label model and the classifier are fitted on.
FIT_ROWS = 50_000
#: How far a given label is trusted before the voters are heard.
LABEL_TRUST = 0.9
THRESHOLD = 0.3
#: A word has a trait for each of these beginnings, in bytes, and one for itself.
BEGINNINGS = [4, 5, 6, 7, 8, None]
#: A text that repeats a beginning so many times has a further trait.
REPEATS = [1, 2, 4]
#: A trait is learned if so many toxic texts of the sample have it; of these, the classifier takes the most telling ones.
LEAST_TEXTS, TRAITS = 3, 1 << 12
_STEM = np.uint64((1 << 64) - 4)  # the last two bits of a trait say how often


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    traits: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # ascending
    trait_weights: np.ndarray = field(default_factory=lambda: np.zeros(0))


def votes(texts: pa.Array) -> np.ndarray:
    """One row per text and one column per voter: 1 where the voter fires."""
    lexicon = textkit.hash_words(pa.array(INSULTS), textkit.ALNUM).hashes
    order = np.argsort(lexicon)
    known = lexicon[order]
    found = []
    for part in textkit.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
        column = part.column("text")
        words = textkit.hash_words(column, textkit.ALNUM)
        fired = np.zeros((len(column), len(INSULTS) + len(PATTERNS)))
        at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        hits = np.flatnonzero(known[at] == words.hashes)
        text_of = np.searchsorted(words.bounds, hits, "right") - 1
        fired[text_of, order[at[hits]]] = 1
        data, offsets = textkit.as_bytes(column)
        own, edges = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        upper, marks, letters = (
            np.diff(np.concatenate(([0], np.cumsum(kind, dtype=np.int64)))[edges])
            for kind in ((own >= 65) & (own <= 90), own == 33, (own | 32 >= 97) & (own | 32 <= 122))
        )
        fired[:, -3] = upper > np.maximum(0.5 * letters, 10)
        fired[:, -2] = marks > np.maximum(0.02 * np.diff(edges), 2)
        fired[:, -1] = np.bincount(text_of, minlength=len(column)) > 1
        found.append(fired)
    return np.concatenate(found) if found else np.zeros((0, len(INSULTS) + len(PATTERNS)))


def label_model(fired: np.ndarray, labels: np.ndarray, turns: int = 20) -> np.ndarray:
    """Posterior probability of being toxic for each row of votes, by expectation-maximisation.

    Each voter has a rate of firing on either kind of text. Voters that fire together more than their kind explains
    share their weight, so that ten copies of one voter count about once.
    """
    if 0 < labels.sum() < len(labels):
        given = np.where(labels == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    else:
        given = np.where(fired[:, : len(INSULTS)].any(axis=1), LABEL_TRUST, 1 - LABEL_TRUST)
    toxic = given
    for _ in range(turns):
        rates, spread = [], []
        for weight in (toxic, 1 - toxic):
            rate = (weight @ fired + 0.1) / (weight.sum() + 1)
            centred = (fired - rate) * np.sqrt(weight)[:, None]
            covariance = centred.T @ centred / (weight.sum() + 1)
            deviation = np.sqrt(np.diag(covariance)) + 1e-6
            rates.append(rate)
            spread.append(np.abs(covariance / np.outer(deviation, deviation)))
        together = np.maximum(*spread)
        np.fill_diagonal(together, 0)
        share = 1 / (1 + np.where(together > 0.2, together, 0).sum(axis=1))
        on, off = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        evidence = (fired * on + (1 - fired) * off) @ share
        toxic = 1 / (1 + np.exp(-np.clip(evidence + np.log(given / (1 - given)), -30, 30)))
    return toxic


def _find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are among the ascending ``known`` ones, and where there."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    hits = np.flatnonzero(known[at] == values)
    return hits, at[hits]


def traits(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text's number and a trait that it has; with ``known``, only those, by their place in it."""
    owners, found = [], []
    for kind, length in enumerate(BEGINNINGS):
        words = textkit.hash_words(texts, textkit.ALNUM, length)
        stems, text_of = textkit.mix(words.hashes + np.uint64(kind)) & _STEM, words.text_of
        if known is not None:
            hits, _ = _find(stems, known & _STEM)
            stems, text_of = stems[hits], text_of[hits]
        order = np.lexsort((stems, text_of))
        stems, text_of = stems[order], text_of[order]
        new = np.ones(len(stems), dtype=bool)
        new[1:] = (stems[1:] != stems[:-1]) | (text_of[1:] != text_of[:-1])
        first = np.flatnonzero(new)
        times = np.diff(first, append=len(stems))
        for level, least in enumerate(REPEATS):
            often = first[times >= least]
            owners.append(text_of[often])
            found.append(stems[often] | np.uint64(level))
    owner, trait = np.concatenate(owners), np.concatenate(found)
    if known is None:
        return owner, trait
    hits, places = _find(trait, known)
    return owner[hits], places


def train(fired: np.ndarray, toxic: np.ndarray, owner: np.ndarray, trait: np.ndarray, n_traits: int, penalty: float = 1.0, turns: int = 25) -> tuple[np.ndarray, float, np.ndarray]:
    """Logistic regression on posterior labels: weights of the voters, bias and weights of the traits.

    Text ``owner[i]`` has ``trait[i]``. Newton's method, with each step found by conjugate gradients.
    """
    dense = np.hstack([fired, np.ones((len(fired), 1))])
    width = dense.shape[1]
    ridge = np.full(width + n_traits, penalty)
    ridge[width - 1] = 1e-3

    def times(w: np.ndarray) -> np.ndarray:
        return dense @ w[:width] + np.bincount(owner, w[width:][trait], len(dense))

    def back(r: np.ndarray) -> np.ndarray:
        return np.concatenate([r @ dense, np.bincount(trait, r[owner], n_traits)])

    def loss(w: np.ndarray, z: np.ndarray) -> float:
        return float(np.sum(np.logaddexp(0, z) - toxic * z) + ridge @ (w * w) / 2)

    w = np.zeros(width + n_traits)
    z = times(w)
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        curve = p * (1 - p) + 1e-6
        scale = np.concatenate([curve @ dense**2, np.bincount(trait, curve[owner], n_traits)]) + ridge
        rest = back(toxic - p) - ridge * w
        step, ahead = np.zeros(len(w)), rest / scale
        size = first = rest @ ahead
        for _ in range(100):
            if size <= 1e-4 * first or size < 1e-12:
                break
            pushed = back(curve * times(ahead)) + ridge * ahead
            far = size / (ahead @ pushed)
            step += far * ahead
            rest -= far * pushed
            size, before = rest @ (rest / scale), size
            ahead = rest / scale + size / before * ahead
        now, moved = loss(w, z), times(step)
        while loss(w + step, z + moved) > now and np.abs(step).max() > 1e-6:
            step, moved = step / 2, moved / 2
        w, z = w + step, z + moved
        if np.abs(step).max() < 1e-4:
            break
    return w[: width - 1], float(w[width - 1]), w[width:]


def telling(with_toxic: np.ndarray, with_other: np.ndarray, toxic: int, other: int) -> np.ndarray:
    """How much it tells of a text's kind to know whether it has a trait: likelihood ratios of counts of texts."""
    total = np.zeros(len(with_toxic))
    having = (with_toxic + with_other) / (toxic + other)
    for n, of in ((with_toxic, toxic), (with_other, other)):
        for seen, share in ((n, having), (of - n, 1 - having)):
            total += seen * np.log(np.maximum(seen, 1e-9) / np.maximum(of * share, 1e-9))
    return total


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> Model:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of ``doc_id``. ``labels`` has ``doc_id``, ``toxic``."""
    sample = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("_doc"), "toxic")
    sample = sample.orderBy(F.xxhash64("_doc"), "_doc", "toxic").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_doc"))
    texts = cut_lineage(texts.select(F.monotonically_increasing_id().alias("row"), "text", F.col("toxic").cast("int").alias("toxic")))

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired = pa.array(list(votes(batch.column("text")).astype(np.int8)), pa.list_(pa.int8()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("toxic"), fired], ["row", "toxic", "votes"])

    rows = texts.mapInArrow(cast, "row long, toxic int, votes array<byte>").limit(max_rows).toArrow().sort_by("row")
    width = len(INSULTS) + len(PATTERNS)
    fired = rows.column("votes").combine_chunks().flatten().to_numpy().reshape(-1, width).astype(float)
    nothing = np.zeros(0, np.int64)
    if not len(fired):
        fired = np.vstack([np.eye(width), np.zeros((width, width))])
        return Model(*train(fired, label_model(fired, np.zeros(len(fired))), nothing, nothing, 0)[:2])
    toxic = label_model(fired, rows.column("toxic").to_numpy())
    numbers = rows.column("row").to_numpy()
    is_toxic = toxic >= 0.5

    def fitted(batches: Iterator[pa.RecordBatch], kinds: tuple[bool, ...]) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """The places in ``numbers`` and the texts of the fitted rows of some kinds."""
        for batch in textkit.slices(batches, "text"):
            hits, places = _find(batch.column("row").to_numpy(), numbers)
            wanted = np.isin(is_toxic[places], kinds)
            yield places[wanted], batch.column("text").take(pa.array(hits[wanted]))

    def of_toxic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, column in fitted(batches, (True,)):
            seen, n = np.unique(traits(column)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(n)], ["trait", "n"])

    counted = texts.mapInArrow(of_toxic, "trait long, n long").groupBy("trait").agg(F.sum("n").alias("n"))
    counted = counted.where(F.col("n") >= LEAST_TEXTS).toArrow()
    known = counted.column("trait").to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, with_toxic = known[order], counted.column("n").to_numpy()[order]

    def of_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(known), np.int64)
        for _, column in fitted(batches, (False,)):
            n += np.bincount(traits(column, known)[1], minlength=len(known))
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["place", "n"])

    others = texts.mapInArrow(of_others, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    with_other = np.zeros(len(known), np.int64)
    with_other[others.column("place").to_numpy()] = others.column("n").to_numpy()
    tells = telling(with_toxic, with_other, int(is_toxic.sum()), int((~is_toxic).sum()))
    chosen = known[np.sort(np.lexsort((known, -tells))[:TRAITS])]

    def of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, column in fitted(batches, (True, False)):
            owner, trait = traits(column, chosen)
            packed = [pa.array([numbers.astype(np.int32).tobytes()]) for numbers in (places[owner], trait)]
            yield pa.RecordBatch.from_arrays(packed, ["owner", "trait"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.Table.from_batches(batches, pa.schema([("owner", pa.binary()), ("trait", pa.binary())]))
        owner, trait = (np.frombuffer(b"".join(pairs.column(name).to_pylist()), np.int32) for name in ("owner", "trait"))
        order = np.argsort(owner, kind="stable")
        weights, bias, trait_weights = train(fired, toxic, owner[order], trait[order], len(chosen))
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (weights, bias, trait_weights)], ["weights", "bias", "trait_weights"])

    # The sample is bounded, so one task can learn from it; only the weights reach the driver.
    sample = texts.mapInArrow(of_all, "owner binary, trait binary").repartition(1)
    learned = sample.mapInArrow(learn, "weights array<double>, bias double, trait_weights array<double>").first()
    return Model(np.array(learned.weights), learned.bias, chosen, np.array(learned.trait_weights))


def score(text: Column, model: Model) -> Column:
    """The probability that a text is toxic."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = []
        for part in textkit.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            column = part.column("text")
            owner, trait = traits(column, model.traits)
            found.append(votes(column) @ model.weights + np.bincount(owner, model.trait_weights[trait], len(column)))
        return pa.array(1 / (1 + np.exp(-(np.concatenate([np.zeros(0), *found]) + model.bias))))

    return scored(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores ``THRESHOLD`` or more; all columns stay as they are."""
    return docs.where(score(docs["text"], fit(docs, labels)) < THRESHOLD)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder, learned without the quarter of labels held out for testing."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
