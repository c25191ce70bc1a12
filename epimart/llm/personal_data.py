"""Personal data by weak supervision over candidate spans.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; these always count. Looser
patterns propose further spans: secrets, and cards and phone numbers in other spellings. On every candidate, strict
ones included, several labelers vote: its shape, a checksum or length rule, a gazetteer of prefixes, and the words
before it. Expectation-maximisation over the counts of all vote patterns in the corpus estimates for each kind how reliable
each labeler is. The posteriors train a linear classifier on traits of the spans themselves (length, kinds of characters,
checksum, neighbours), which decides on the looser candidates.

The texts are read once. What is gathered for the estimate is one row per pattern of votes and traits, whose number is
bounded whatever the size of the corpus.

Defined cases: a null text has no spans. Repeated rows each give their own result. Offsets count code points, and ends
are exclusive. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import textkit
from epimart.llm.ranges import constant_array
from epimart.session import cut_lineage

#: In the order in which spans that begin together are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+")
LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
DIGIT = re.compile("[0-9]")

#: Words that often stand before a span of a kind.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write to|reply)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|client|from)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|debit|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|cell)\b", re.I),
    "secret": re.compile(r"\b(?:token|secret|password|passwd|api[_ -]?key|key|bearer|auth)\b", re.I),
}
#: How genuine values of a kind begin or end: mail domains, private networks excluded, issuers, country codes, key formats.
GAZETTEER = {
    "email": re.compile(r".*\.(?:com|org|net|edu|gov|io|de|fr|es|uk)\Z", re.I | re.S),
    "ip": re.compile(r"(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]|2[3-5]\d)"),
    "card": re.compile(r"4|5[1-5]|2[2-7]|3[47]|6(?:011|5)"),
    "phone": re.compile(r"\+(?:1|33|34|44|49)\b|\(?[2-9]"),
    "secret": re.compile(r"[0-9a-f]+\Z|[0-9A-F]+\Z|AKIA|ghp_|sk[-_]|xox"),
}
LABELERS = ["strict", "form", "gazetteer", "context"]
#: Traits that the span classifier sees: lengths reached, characters inside, and what stands around the span.
LENGTHS = [12, 16, 24, 36, 50]
INSIDE = [re.compile(p) for p in ("[a-z]", "[A-Z]", "[0-9]", "[ ().-]", "[_/+]", "[0-9]{5}")]
BEFORE = [re.compile(r"[=:]\s?[\"']?\Z"), re.compile(r"[\"'`]\Z")]
TRAITS = len(LENGTHS) + len(INSIDE) + len(BEFORE) + 2


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each ``@`` is looked at once, so a long run of letters costs no more than its length."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans that certainly count, as kind, start and end."""
    spans = [(0, *span) for span in emails(text)]
    if DIGIT.search(text):
        spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _outside(found: list[tuple[int, int, int, bool]]) -> Callable[[int, int], bool]:
    """Whether a span overlaps none of those found so far."""
    taken = sorted((start, end) for _, start, end, _ in found)
    starts, ends = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or ends[before - 1] <= start

    return free


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """All spans to judge, as kind, start, end and the votes on them: bit ``i`` for labeler ``i``."""
    found = [(*span, True) for span in strict_spans(text)]
    if DIGIT.search(text):
        for kind, pattern in ((4, SECRET), (3, LOCAL_PHONE), (2, CARD)):
            free = _outside(found)
            for m in pattern.finditer(text):
                if free(*m.span()) and (kind != 2 or m.end() - m.start() >= 13 and 13 <= len(_digits(m[0])) <= 19):
                    found.append((kind, *m.span(), False))
    return [(kind, start, end, _votes(text, kind, start, end, sure)) for kind, start, end, sure in found]


def _votes(text: str, kind: int, start: int, end: int, strict: bool) -> int:
    name, value = KINDS[kind], text[start:end]
    if name == "card":
        form = _luhn(_digits(value))
    elif name == "secret":
        form = len(set(value)) >= 10 and bool(DIGIT.search(value)) and bool(re.search("[A-Za-z]", value))
    else:
        form = len(value) <= 64
    known = bool(GAZETTEER[name].match(value))
    near = bool(CONTEXT[name].search(text, max(0, start - 30), start))
    return strict | form << 1 | known << 2 | near << 3


def _traits(text: str, start: int, end: int, votes: int) -> int:
    """Bit ``i`` for trait ``i``; the last two are the form (of cards, the checksum) and a telling word before the span."""
    value, before = text[start:end], text[max(0, start - 3) : start]
    traits = [len(value) >= n for n in LENGTHS] + [p.search(value) for p in INSIDE] + [p.search(before) for p in BEFORE]
    traits += [votes >> LABELERS.index(name) & 1 for name in ("form", "context")]
    return sum(1 << i for i, has in enumerate(traits) if has)


def reliability(patterns: np.ndarray, counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Posterior probability of each vote pattern (rows of 0 and 1) being personal data, by expectation-maximisation."""
    true = (patterns.sum(axis=1) + 0.5) / (patterns.shape[1] + 1)
    for _ in range(turns):
        weight, other = counts * true, counts * (1 - true)
        hit, false = ((w @ patterns + 1 + prior) / (w.sum() + 3) for w, prior in ((weight, 0.5), (other, -0.5)))
        odds = np.log(weight.sum() + 1) - np.log(other.sum() + 1)
        odds = odds + patterns @ np.log(hit / false) + (1 - patterns) @ np.log((1 - hit) / (1 - false))
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return true


def span_classifier(features: np.ndarray, true: np.ndarray, counts: np.ndarray, turns: int = 25) -> np.ndarray:
    """Logistic regression on posteriors, one row per pattern weighted by its count; returns the weights, the constant last."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (counts * (p * (1 - p) + 1e-6))[:, None]).T @ x + np.eye(len(w))
        w += np.linalg.solve(slope, x.T @ (counts * (true - p)) - w)
    return w


def learn(kinds: np.ndarray, votes: np.ndarray, traits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of the span classifier, one row per kind, from the counts of all patterns; a kind never seen is refused."""
    weights = np.zeros((len(KINDS), TRAITS + 1))
    weights[:, -1] = -1
    votes, traits = (bits[:, None] >> np.arange(n) & 1 for bits, n in ((votes, len(LABELERS)), (traits, TRAITS)))
    for kind in np.unique(kinds):
        mine = kinds == kind
        patterns, which = np.unique(votes[mine], axis=0, return_inverse=True)
        which = which.reshape(-1)
        true = reliability(patterns.astype(float), np.bincount(which, counts[mine]))
        weights[kind] = span_classifier(traits[mine].astype(float), true[which], counts[mine])
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document (``doc_id``, ``text``).

    Returns ``doc_id``, ``base`` (spans of the strict patterns) and ``spans`` (all accepted spans), both arrays of
    ``start``, ``kind`` (position in ``KINDS``) and ``end``, in that order.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("votes", pa.int32()), ("traits", pa.int32())]))
        for batch in textkit.slices(batches, "text"):
            found = [
                [
                    {"start": start, "kind": kind, "end": end, "votes": votes, "traits": _traits(text, start, end, votes)}
                    for kind, start, end, votes in candidates(text or "")
                ]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, shape)], ["doc_id", "found"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = cut_lineage(texts.mapInArrow(look, "doc_id long, found array<struct<start:long,kind:int,end:long,votes:int,traits:int>>"))
    pattern = ["kind", "votes", "traits"]
    seen = found.select(F.explode("found").alias("s")).groupBy(*[F.col(f"s.{c}").alias(c) for c in pattern]).count().collect()
    columns = np.array([tuple(row) for row in seen], dtype=np.int64).reshape(-1, 4).T
    weights = constant_array(learn(*columns[:3], columns[3].astype(float)).reshape(-1).tolist(), "double")
    weight = lambda span, trait: F.get(weights, span["kind"] * (TRAITS + 1) + trait)
    has = lambda span, trait: F.shiftright(span["traits"], trait).bitwiseAND(1)
    strict = lambda span: span["votes"].bitwiseAND(1) == 1
    bare = lambda span: F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))
    good = lambda span: strict(span) | (sum((has(span, t) * weight(span, t) for t in range(TRAITS)), weight(span, TRAITS)) >= 0)
    return found.select(
        "doc_id",
        F.array_sort(F.transform(F.filter("found", strict), bare)).alias("base"),
        F.array_sort(F.transform(F.filter("found", good), bare)).alias("spans"),
    )


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document of the folder."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_as_text(F.col("base")), 256).alias("base_sha256"), spans_as_text(F.col("spans")).alias("spans"))
