"""Corpus operators on small made-up texts: odd rows, brute-force comparisons and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from epimart.llm import (
    decontaminate,
    fingerprints,
    licenses,
    line_dedup,
    linking,
    near_duplicates,
    packing,
    personal_data,
    sharding,
    textkit,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string, component_id string, lines string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


#: Made up for the test: nulls, blanks, one-word and very long texts, equal texts, repeated rows, columns named like results.
ODD = [
    (1, "", "en", "a", 0, 1, "x", "y", "z"),
    (2, None, None, None, None, None, None, None, None),
    (3, "one", "en", "a", 3, 1, "x", "y", "z"),
    (4, prose(1, 60), "en", "a", 1, 1, "x", "y", "z"),
    (5, prose(1, 60), "en", "b", 1, 1, "x", "y", "z"),
    (5, prose(1, 60), "en", "b", 1, 1, "x", "y", "z"),
    (None, prose(2, 60), "en", "b", 1, 1, "x", "y", "z"),
    (7, " \n\t ", "en", "b", 1, 1, "x", "y", "z"),
    (8, "naïve ŵ 😀 " * 20_000, "cy", "c", 1, 1, "x", "y", "z"),
    (9, "a" * 300_000, "en", "c", 1, 1, "x", "y", "z"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_follow_the_words_whatever_the_block():
    texts = ["A b  c\td", "", None, "Ünï x", "word " * 300_000, "b"]
    found = textkit.hash_words(pa.array(texts))
    expected = [(t or "").encode().lower().split() for t in texts]
    assert np.diff(found.bounds).tolist() == [len(e) for e in expected]
    seen = {}
    for word, value in zip((w for e in expected for w in e), found.hashes.tolist(), strict=True):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_near_duplicates_on_odd_rows(odd, none):
    found = near_duplicates.near_duplicates(odd, words=3, percent=85).collect()
    got = sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"] or -1, r["kept"]) for r in found)
    assert [(d, c, k) for d, _, c, k in got] == [
        (-1, -1, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (5, 4, False), (7, 7, True), (8, 8, True), (9, 9, True),
    ]
    assert {d: n for d, n, _, _ in got} == {-1: 58, 1: 0, 2: 0, 3: 1, 4: 58, 5: 58, 7: 0, 8: 3, 9: 1}
    kept = near_duplicates.keep_one(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 2, 3, 4, 7, 8, 9]
    assert near_duplicates.near_duplicates(none).count() == near_duplicates.keep_one(none).count() == 0


def test_near_duplicates_follow_chains_and_stop_at_the_threshold(spark):
    base = words(5, 300)
    chain = [base[:]]
    for k in range(1, 6):  # each differs from the one before in one word, so the ends differ more than the threshold allows
        chain.append([*chain[-1][: k * 40], f"new{k}", *chain[-1][k * 40 + 1 :]])
    far = [w if i % 9 else f"x{i}" for i, w in enumerate(base)]
    rows = [(10 + i, " ".join(w)) for i, w in enumerate(chain)] + [(99, " ".join(far))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=97).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {**{10 + i: 10 for i in range(6)}, 99: 99}


def test_line_dedup(spark, odd, none):
    line = "The quick brown fox jumps over the lazy dog near the quiet river bank today"
    rows = [(1, f"{line}\n\nfirst"), (2, f"second\n{line}!\n\nfirst"), (3, line), (4, None)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: f"{line}\n\nfirst", 2: "second\n", 3: "", 4: None}
    result = line_dedup.dedup_lines(odd)
    assert result.columns == odd.columns
    assert result.count() == len(ODD)
    by_id = {r["doc_id"]: r["text"] for r in result.collect()}
    assert by_id[4] == prose(1, 60) and by_id[5] == "" and by_id[8] == ODD[8][1] and by_id[2] is None
    assert line_dedup.dedup_lines(none).count() == 0


def test_blank_lines_with_windows_ends_stay(spark):
    line = "The quick brown fox jumps over the lazy dog near the quiet river bank today\r\n"
    docs = spark.createDataFrame([(1, f"{line}\r\n\t\r\none\r\n"), (2, f"two\r\n\r\n{line}"), (3, f"\r\n{line}"), (4, "\r\n"), (5, None)], "doc_id long, text string")
    expected = {1: f"{line}\r\n\t\r\none\r\n", 2: "two\r\n\r\n", 3: "\r\n", 4: "\r\n", 5: None}
    assert dict(map(tuple, line_dedup.dedup_lines(docs).collect())) == expected
    del expected[3]  # it had more than blank lines before
    assert dict(map(tuple, line_dedup.dedup_lines(docs, keep_emptied=False).collect())) == expected


def test_decontamination_finds_items_in_long_texts(spark, odd, none):
    items = [(i, prose(100 + i, 20 + 9 * i)) for i in range(8)] + [(50, "too short"), (51, None)]
    docs = [(i, " ".join([prose(200 + i, 3000), items[i][1].upper(), prose(300 + i, 2000)])) for i in range(8)] + [(90, prose(400, 5000)), (91, None)]
    docs, tests = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id")))
    found = decontaminate.find_items(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(i, i, 1.0) for i in range(8)]
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, tests).collect()) == [90, 91]
    assert decontaminate.drop_contaminated(odd, tests).count() == len(ODD)
    assert decontaminate.find_items(odd, tests.limit(0)).count() == decontaminate.find_items(none, tests).count() == 0


def test_decontamination_finds_very_short_items(spark):
    # Made-up items of one to nine words, in other case and between other words; each also lacks in one text its last word.
    items = [(n, prose(700 + n, n)) for n in range(1, 10)] + [(20, ""), (21, prose(702, 2))]
    docs = [(n, f"{prose(800 + n, 400)} {items[n - 1][1].upper()}  {prose(900 + n, 30)}") for n in range(1, 10)]
    docs += [(n + 10, f"{prose(800 + n, 400)} {' '.join(items[n - 1][1].split()[:-1])} {prose(900 + n, 30)}") for n in range(1, 9)]
    docs, tests = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id")))
    found = decontaminate.find_items(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted([*((n, n) for n in range(1, 10)), (2, 21)])
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, tests).collect()) == list(range(11, 19))


def test_sharding_balances_bytes_and_keeps_groups(spark, odd, none):
    rows = [(i, f"text {i % 300}", 50 + i % 7) for i in range(3000)] + [(9000 + i, "hot", 50) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bytes long")
    found = sharding.assign_shards(docs, docs["text"], docs["bytes"], 8).toPandas()
    sizes = found.groupby("shard")["bytes"].sum()
    assert len(found) == len(rows) and len(sizes) == 8 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert (found[found.text != "hot"].groupby("text").shard.nunique() == 1).mean() > 0.95
    assert sharding.assign_shards(odd, odd["text"], odd["n_chars"], 3).count() == len(ODD)
    assert sharding.assign_shards(none, none["text"], none["n_chars"], 3).count() == 0


def test_sharding_divides_only_groups_that_fit_no_shard(spark):
    # Made-up sizes: three groups of 8 % each, one of 20 %, and single texts.
    rows = [(i, f"group {i % 3}", 50) for i in range(2400)] + [(3000 + i, "huge", 50) for i in range(2000)] + [(6000 + i, f"text {i}", 50) for i in range(5600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bytes long")
    found = sharding.assign_shards(docs, docs["text"], docs["bytes"], 8).toPandas()
    sizes, held = found.groupby("shard")["bytes"].sum(), found.groupby("text").shard.nunique()
    assert len(found) == len(rows) and len(sizes) == 8 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert held.pop("huge") == 2 and held.max() == 1


def test_fingerprints_add_up_and_ignore_the_order_of_paragraphs(spark, none):
    a, b = prose(1, 80), prose(2, 90)
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{a}"), (3, a), (4, b), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", fingerprints.hashes_of("text").alias("h"))
    vector = {r["doc_id"]: r["v"] for r in docs.select("doc_id", fingerprints.vector_of(docs["h"]).alias("v")).collect()}
    assert vector[1] == vector[2] != vector[3] and vector[5] == vector[6] == [0] * len(vector[1])
    sums = spark.createDataFrame([(vector[3], vector[4], vector[1])], "a array<long>, b array<long>, ab array<long>")
    both, left = sums.select(fingerprints.add(sums["a"], sums["b"]), fingerprints.subtract(sums["ab"], sums["b"])).first()
    assert both == vector[1] and left == vector[3]


def test_edited_texts_take_their_second_half_from_the_next_document(spark, odd, tmp_path):
    odd.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(spark, str(tmp_path)).collect()}
    texts = {r[0]: r[1] or "" for r in ODD if r[0]}
    order = sorted(texts, reverse=True)
    for doc, following in zip(order, order[1:] + order[:1], strict=True):
        half = len(texts[doc]) // 2
        edited = texts[doc][: len(texts[doc]) - half] + texts[following][:half]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc]["n_chars"] == len(texts[doc]) and 0 <= found[doc]["near_edited"] <= 1
    assert found[4]["fingerprint"] == found[5]["fingerprint"] and found[5]["near_next"] == 1.0


def test_license_phrases_equal_a_plain_search(spark, odd, none):
    rng = random.Random(4)
    pool = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "the", "gnu", "under", "x", "nc"]
    rows = [(i, rng.choice([" ", "-", ". "]).join(rng.choices(pool, k=rng.randint(0, 40)))) for i in range(400)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, text in rows:
        tokens = re.findall("[a-z]+", text)
        places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(tokens)) if tokens[i : i + len(p.split())] == p.split()]
        row = found[doc]
        assert (row["n_words"], row["n_base"]) == (len(tokens), len(places))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert licenses.scan_licenses(odd).count() == len(ODD) and licenses.scan_licenses(none).count() == 0


def test_license_templates_are_found_when_altered(spark):
    text = "Permission is hereby granted, free of charge, to any reader obtaining a copy of this software"
    rows = spark.createDataFrame([(1, f"intro {text} end"), (2, "permission to copy this software")], "doc_id long, text string")
    assert {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(rows).collect()} == {1: "mit", 2: ""}


def test_license_spans_survive_insertions_that_repeat_the_template(spark):
    start, end = "permission is hereby granted free of charge to any person", "obtaining a copy of this software"
    inserted = ["(whoever that is)", "(permission is personal)", "(granted free of charge)"]
    rows = [(i, f"one two {start} {words} {end} three") for i, words in enumerate(inserted)]
    rows.append((9, f"{start} {end}. All rights reserved. " + licenses.TEMPLATES[-1][1]))
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, words in enumerate(inserted):
        assert [(s["label"], s["start"], s["end"]) for s in found[i]["spans"]] == [("mit", 2, 18 + len(words.split()))]
    assert [(s["label"], s["start"], s["covered"]) for s in found[9]["spans"]] == [("mit", 0, 1.0), ("reserved", 16, 1.0), ("mpl", 19, 1.0)]


def test_given_license_texts_are_found_whole(spark):
    template = prose(31, 900)  # a made-up license text
    text = template.split()
    altered = [w if i % 50 else "other" for i, w in enumerate(text)]
    docs = spark.createDataFrame([(1, " ".join(["intro", *altered, "end"])), (2, " ".join(text[:400]))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs, [("own", template)]).collect()}
    assert [(s["label"], s["start"], s["end"]) for s in found[1]["spans"]] == [("own", 2, 901)]
    assert found[2]["labels"] == "" and 0.4 < found[2]["score"] < 0.5


def test_strict_personal_data_equals_plain_patterns():
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    rng = random.Random(7)
    for _ in range(20_000):  # random characters, made up for the test
        text = "".join(rng.choices("a@.+-_ %(1202599\n", k=rng.randint(0, 45)))
        expected = [(k, *m.span()) for k, (pattern, good) in enumerate(plain) for m in re.finditer(pattern, text) if good(m[0])]
        assert sorted(personal_data.strict_spans(text)) == expected


def test_personal_data_adds_secrets_and_survives_odd_rows(spark, odd, none):
    # The addresses, numbers and the token are made up for the test.
    rows = [(i, f'mail ana.{i}@example.com token = "{hashlib.sha1(str(i).encode()).hexdigest()}" or +1 (555) 010-{1000 + i}') for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all([s["kind"] for s in r["base"]] == [0, 3] and [s["kind"] for s in r["spans"]] == [0, 4, 3] for r in found)
    assert personal_data.find_personal_data(odd).count() == len(ODD) and personal_data.find_personal_data(none).count() == 0


def test_span_classifier_tells_keys_from_long_words_without_a_telling_word(spark):
    # Made-up keys, most after a telling word, and made-up file names of the same length.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'set token="{key(i)}"' if i % 4 else f'use ="{key(i)}"') for i in range(200)]
    rows += [(1000 + i, f"see chapter/section/part_{i % 10}/{'ab' * 8} there") for i in range(200)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found if r["spans"]} == set(range(200))


def test_numbers_with_a_wrong_checksum_are_no_cards(spark):
    # Made-up numbers of 16 digits: about one in ten passes the checksum, and the order numbers among them stay out.
    rows = [(i, f"order 4{i:015d} of today") for i in range(400)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["spans"] == r["base"] for r in found) and sum(len(r["base"]) for r in found) == 40


def test_toxicity_on_held_out_texts(spark, odd, none):
    rng = random.Random(2)
    # Invented texts; some carry insults.
    rows = [(i, prose(i, 50) + (" you " + " ".join(rng.sample(["idiot", "moron", "scum", "loser", "trash"], 3)) if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(docs["text"], model)).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(200, 400))
    assert toxicity.drop_toxic(odd, labels.limit(0)).columns == odd.columns
    assert toxicity.drop_toxic(odd, labels).count() == len(ODD) and toxicity.drop_toxic(none, labels).count() == 0


def test_toxicity_finds_texts_without_a_word_of_the_lexicon(spark):
    rng = random.Random(5)
    # Invented texts; toxic ones repeat an invented insult with another ending each time.
    rows = [(i, prose(5000 + i, 50) + (" " + " ".join("zwörk" + "".join(rng.choices("abcdefghij", k=4)) for _ in range(3)) if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept & set(range(200, 400)) == {i for i in range(200, 400) if i % 4}


def test_packing_fills_sequences_without_conflicts(spark, odd, none):
    rng = random.Random(3)
    rows = [(i, prose(i % 900, rng.randint(1, 90) if i % 900 else 300), f"s{rng.randint(0, 9)}") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = packing.pack(docs, packing.word_count(docs["text"]), docs["source"], docs["text"], capacity=128, per_source=2).toPandas()
    assert found.groupby("doc_id").n_words.sum().to_dict() == {i: len(text.split()) for i, text, _ in rows}
    sequences = found.groupby("sequence_id")
    assert sequences.n_words.sum().max() <= 128 and found.n_words.sum() / 128 / sequences.ngroups > 0.9
    whole = found.merge(docs.toPandas(), on="doc_id")
    whole = whole[whole.n_words < 128]
    assert whole.groupby(["sequence_id", "text"]).size().max() == 1 and whole.groupby(["sequence_id", "source"]).size().max() <= 2
    assert {r["doc_id"] for r in packing.pack_texts(odd).collect()} == {r[0] for r in ODD} and packing.pack_texts(none).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    # Invented texts: groups of ten that differ in one word, and a document without words.
    rows = [(i, " ".join([*words(i // 10, 60), f"word{i}"]), f"s{i % 10}") for i in range(200)] + [(200, " ", "s1"), (None, prose(999, 60), "s2"), (7, prose(998, 60), "s3")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = packing.packed_documents(spark, str(tmp_path)).toPandas()
    assert len(found) == len(rows) and found.sequence_id.nunique() < 20
    found = found[found.n_words == 61]
    assert len(found) == 200 and found.groupby(["sequence_id", found.doc_id // 10]).size().max() == 1


def test_url_rules(spark, none):
    cases = {
        "http://a.example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "https://example.com?/de/": ("example.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "extra") for i, url in enumerate([*cases, *cases])], "page_id long, url string, host string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate([*cases.values(), *cases.values()]))
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0 and url_filter.judge_urls(pages, rules.limit(0)).count() == 16


def test_thinned_keys_link_the_same_records():
    rng = np.random.default_rng(1)
    keys, ids = rng.integers(0, 30, 400), rng.integers(-40, 40, 400)

    def groups(rows):
        root = {i: i for i in set(ids.tolist())}
        for _ in root:
            first = {}
            for key, i in rows:
                first[key] = min(first.get(key, root[i]), root[i])
            root = {i: min([root[i], *(first[key] for key, j in rows if j == i)]) for i in root}
        return root

    for some in (slice(0, 25), slice(0, 60), slice(0, 0)):
        thinned = linking.thin(keys[some], ids[some])
        thinned = list(zip(*(c.to_pylist() for c in thinned.columns), strict=True))
        assert groups(thinned) == groups(list(zip(keys[some].tolist(), ids[some].tolist(), strict=True)))
        assert all(sum(key == k for key, _ in thinned) == 1 for k in set(keys[some].tolist()))


def test_large_candidate_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_RECORDS", 8)
    monkeypatch.setattr(linking, "PIVOTS", 2)
    rng = np.random.default_rng(5)
    sets = {i: set(range(i, i + 20)) for i in range(60)}  # a chain: only neighbours are similar enough
    sets |= {100 + i: {*range(1000, 1030), 5000 + i} for i in range(90)}  # near copies of one text
    sets |= {300 + i: set(rng.integers(10_000, 10_000_000, 20).tolist()) for i in range(30)}  # like nothing else
    rows = [(i, np.array(sorted(s), dtype=np.int64).tobytes()) for i, s in sets.items()]
    records = spark.createDataFrame(rows, "id long, items binary")
    groups = spark.createDataFrame([(i, 0) for i in sets], "id long, root long")
    found = {r["id"]: r["root"] for r in linking.components(linking.confirm(groups, records, 90)).collect()}
    assert found == {i: 0 if i < 60 else 100 for i in sets if i < 300}
