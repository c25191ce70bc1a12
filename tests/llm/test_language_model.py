"""The language model: counts against a plain version, normalised probabilities, and accuracy on texts it has not seen."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epimart.llm import language_model

SCHEMA = "doc_id long, text string, held_out string, rare string, _row int, word string"

#: Made up for the test: two languages whose words never mix within a text.
LANGUAGES = [[f"{letter}{n}en" for n in range(300)] for letter in "ab"], [[f"{letter}{n}os" for n in range(300)] for letter in "cd"]


def made_up(n: int) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(n):
        nouns, verbs = LANGUAGES[i % 2]
        pairs = [(nouns[int(300 * rng.random() ** 3)], verbs[int(300 * rng.random() ** 3)]) for _ in range(rng.randint(0, 60))]
        rows.append((i, " ".join(w for pair in pairs for w in pair), "x", "y", 1, "z"))
    return rows + [(n, None, "x", "y", 1, "z"), (n, "", "x", "y", 1, "z"), (None, "A0EN  a0en\n", "x", "y", 1, "z"), (n + 1, "ŵ É" * 999, "x", "y", 1, "z")]


def scores(spark, rows, folder) -> list:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return language_model.scored_documents(spark, str(folder)).collect()


def plain_counts(rows: list[tuple]) -> tuple[list[tuple], int]:
    """Tokens, known tokens and the score by counts alone for every row, and the number of training tokens."""
    split = [re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) + ["\n"] for r in rows]
    held = [r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows]
    counts = Counter(w for words, out in zip(split, held) if not out for w in words)
    total = sum(counts.values()) + len(counts) + 1
    out = [(r[0], h, len(s), sum(w in counts for w in s), round(sum(math.log10((counts[w] + 1) / total) for w in s), 6)) for r, h, s in zip(rows, held, split)]
    return sorted(out, key=str), total - len(counts) - 1


@pytest.mark.parametrize("frequent", [1 << 16, 40], ids=["all words frequent", "most words joined"])
def test_counts_equal_a_plain_version_and_unseen_texts_are_predicted(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "OWN_WORDS", 30)
    rows = made_up(2500)
    got = scores(spark, rows, tmp_path)
    expected, total = plain_counts(rows)
    assert sorted(((r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got), key=str) == expected
    assert {r.train_tokens for r in got} == {total}
    unseen = [r for r in got if r.held_out and r.n_tokens > 20]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert len(unseen) > 50 and gain > 0.2  # knowing the language and whose turn it is would give up to 0.6


def test_probabilities_add_up_to_one():
    model = language_model.Model(np.full(300, 1 / 300))
    rng = np.random.default_rng(2)
    learner = language_model.Learner(model)
    for _ in range(50):
        learner.learn(*rng.integers(0, 300, (3, 100)))
    one, two, sums = model.probabilities()
    assert np.allclose(np.exp(one[7] + two[:, :] - sums[7][:, None]).sum(1), 1)


def test_tokens_of_neighbouring_texts_stay_apart():
    apart = [language_model.tokens(pa.array([t])) for t in ("ab c", "d", "", " e\n")]
    joined = language_model.tokens(pa.array(["ab c", "d", "", " e\n"]))
    assert (joined.words == np.concatenate([t.words for t in apart])).all()
    assert (joined.groups == np.concatenate([t.groups for t in apart])).all()
    assert joined.bounds.tolist() == [0, 3, 5, 6, 8]


def test_odd_tables(spark, tmp_path):
    assert scores(spark, [], tmp_path / "empty") == []
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2)
    only = scores(spark, [(held, "a b", "x", "y", 1, "z")] * 2, tmp_path / "untrained")
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in only] == [(3, 0, 0, 0.0)] * 2
    assert all(math.isfinite(r.score) and r.score < 0 for r in only)
