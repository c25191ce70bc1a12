"""License scanning with a suffix automaton over the words of license texts.

The automaton holds every run of words of all templates and phrases. A document's words are streamed through it, which
gives for each word the longest run ending there that some template has (the matching statistics). Long runs are
chained where they follow one another in a template and in the document; a chain that covers enough of its template is
the span of a license. Words that no template holds side by side never reach the automaton.

Defined cases: a null or empty text has no words, no labels, no spans and score 0. Repeated rows each give their own result.
Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm import textkit

#: Phrases that settle a label wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Texts by which license notices are recognised, also when they are abridged or altered a little.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
    ("cc-by", "licensed under cc by"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    (
        "mit",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the"
        " warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors"
        " or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or"
        " otherwise arising from out of or in connection with the software or the use or other dealings in the software",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]
#: A run must have this many words to join a chain, and a chain must cover this share of its template to be a span.
SHORTEST_RUN = 2
COVERED = 0.8
#: Words between two runs of one chain, at most.
GAP = 4


class Automaton:
    """Generalised suffix automaton of word sequences, with the places where each state's runs end."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly one word more than ``state``, split off a longer one where necessary."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Span(NamedTuple):
    """Words ``start`` to ``end`` (exclusive) of a document that hold the share ``covered`` of a template."""

    label: str
    start: int
    end: int
    covered: float


class Chain(NamedTuple):
    """Runs that follow one another: first word and end in the document, end in the template, words covered."""

    start: int
    stop: int
    used: int
    covered: int


class Scanner:
    """Finds phrases and templates (label and text) in documents given as word hashes."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        texts = [*PHRASES, *(text for _, text in templates)]
        self.labels = [*PHRASES.values(), *(label for label, _ in templates)]
        found = textkit.hash_words(pa.array(texts), textkit.ALNUM)
        self.known = np.unique(found.hashes)
        ids = np.searchsorted(self.known, found.hashes)
        sequences = [ids[a:b].tolist() for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        self.sizes = [len(s) for s in sequences]
        self.automaton = Automaton(sequences)
        self.beside = np.zeros((len(self.known), len(self.known)), dtype=bool)
        for words in sequences:
            self.beside[words[:-1], words[1:]] = True
        self.phrases = self._phrases(sequences[: len(PHRASES)])
        self.shorter = self._shorter()

    def _shorter(self) -> list[list[tuple[int, int, int]]]:
        """For each state, places (template, end, length) that hold only a shorter part of its runs."""
        places: list[list[tuple[int, int, int]]] = [[] for _ in self.automaton.link]
        for state in sorted(range(1, len(places)), key=self.automaton.length.__getitem__):
            link = self.automaton.link[state]
            size = self.automaton.length[link]
            if size >= SHORTEST_RUN:
                fresh = self.automaton.ends[link] - self.automaton.ends[state]
                places[state] = [(template, at, size) for template, at in fresh] + places[link]
        return places

    def _phrases(self, phrases: list[list[int]]) -> list[list[int]]:
        """For each state, the phrases with which its runs can end: its own and those of all shorter suffixes."""
        found: list[list[int]] = [[] for _ in self.automaton.link]
        for number, words in enumerate(phrases):
            state = list(self.automaton.statistics(words))[-1][0]
            found[state].append(number)
        for state in sorted(range(1, len(found)), key=self.automaton.length.__getitem__):
            found[state] += found[self.automaton.link[state]]
        return found

    def runs(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known word ids, and the begin and end of every stretch whose neighbours all stand together in a template."""
        ids = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        known = self.known[ids] == hashes
        pairs = np.zeros(len(hashes) + 1, dtype=bool)
        at = np.flatnonzero(known[:-1] & known[1:])
        pairs[at + 1] = self.beside[ids[at], ids[at + 1]]
        change = np.flatnonzero(pairs[1:] != pairs[:-1])
        return ids, change[::2], change[1::2] + 1

    def scan(self, ids: np.ndarray, stretches: list[tuple[int, int]]) -> tuple[list[tuple[int, str]], list[Span], float]:
        """Starts and labels of phrases, spans of phrases and templates, and the best covered share of any."""
        places: list[tuple[int, str]] = []
        best = 0.0
        spans: dict[tuple[int, int], Span] = {}
        chains: dict[int, dict[int, Chain]] = {}
        for begin, end in stretches:
            for stop, (state, length) in enumerate(self.automaton.statistics(ids[begin:end].tolist()), begin + 1):
                for phrase in self.phrases[state]:
                    size = self.sizes[phrase]
                    if size <= length:
                        places.append((stop - size, self.labels[phrase]))
                        spans[phrase, stop - size] = Span(self.labels[phrase], stop - size, stop, 1.0)
                        best = 1.0
                if length < SHORTEST_RUN:
                    continue
                for template, at, size in [*((t, at, length) for t, at in self.automaton.ends[state]), *self.shorter[state]]:
                    chain = _longest_chain(chains.setdefault(template, {}), stop, at, size)
                    share = min(1.0, chain.covered / self.sizes[template])
                    best = max(best, share)
                    known = spans.get((template, chain.start))
                    if share >= COVERED and (known is None or known.covered < share):
                        spans[template, chain.start] = Span(self.labels[template], chain.start, stop, share)
        return places, _apart(spans.values()), best


def _longest_chain(chains: dict[int, Chain], stop: int, at: int, size: int) -> Chain:
    """Add the run that ends at ``stop`` in the document and at ``at`` in the template to the chain that it makes longest.

    All chains that a later run can still join are kept, by how far document and template are shifted: a part of the
    template that recurs in between starts a chain of its own and doesn't end the others.
    """
    for shift in [shift for shift, chain in chains.items() if stop - size - chain.stop > GAP]:
        del chains[shift]
    best = Chain(stop - size, stop, at, size)
    for chain in chains.values():
        fresh = min(size, at - chain.used, stop - chain.stop)
        if fresh > 0 and chain.covered + fresh > best.covered:
            best = Chain(chain.start, stop, at, chain.covered + fresh)
    chains[stop - at] = best
    return best


def _apart(spans: Iterable[Span]) -> list[Span]:
    """Of spans of one label that overlap, the one that covers more; all in reading order."""
    kept: dict[str, list[Span]] = {}
    for span in sorted(spans, key=lambda s: (s.start, s.end)):
        own = kept.setdefault(span.label, [])
        if own and span.start < own[-1].end:
            own[-1] = max(own[-1], span, key=lambda s: s.covered * (s.end - s.start))
        else:
            own.append(span)
    return sorted((span for own in kept.values() for span in own), key=lambda s: (s.start, s.end, s.label))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licenses of each document (``doc_id``, ``text``), by ``templates``: labels and texts, also whole license texts.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start), ``base_labels``, ``labels`` (those of templates too), ``score`` (the best covered share of any
    template or phrase) and ``spans``: label, start, end (in words, exclusive) and covered share of every notice found.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(span)]
        for batch in textkit.slices(batches, "text"):
            words = textkit.hash_words(batch.column("text"), textkit.ALNUM)
            ids, begins, ends = scanner.runs(words.hashes)
            stretches: dict[int, list[tuple[int, int]]] = {}
            for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
                text = int(np.searchsorted(words.bounds, begin, "right")) - 1
                while begin < end:  # a stretch never runs on into the next text
                    stop = min(end, int(words.bounds[text + 1]))
                    if stop - begin > 1:
                        stretches.setdefault(text, []).append((begin - int(words.bounds[text]), stop - int(words.bounds[text])))
                    begin, text = stop, text + 1
            rows: list[tuple] = [(0, None, None, "", "", 0.0, [])] * batch.num_rows
            for text, own in stretches.items():
                places, spans, score = scanner.scan(ids[words.bounds[text] : words.bounds[text + 1]], own)
                base = {label for _, label in places}
                labels = base | {span.label for span in spans}
                first, last = (min(places)[0], max(places)[0]) if places else (None, None)
                found = [span._asdict() for span in spans]
                rows[text] = (len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, found)
            columns = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)), *map(pa.array, columns, kinds)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, spans array<struct<label:string,start:long,end:long,covered:double>>"
    )
    return texts.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document of the folder."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
