"""Licence scan with a generalised suffix automaton over licence words.

All templates go into one automaton.  A text streams through it word by word,
which gives the matching statistics: at every word, the longest run ending there that
occurs in some template.  Long runs are chained in template order into covered
spans, and a template counts as present when a chain covers enough of it.

Only stretches of words that all occur in templates are streamed; elsewhere
the longest run is empty anyway.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import hash_words, slices

#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Standard headers and defining sentences of licence notices.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "all-rights-reserved": "All rights reserved",
}

#: Labels of full texts whose files are named by the licence alone.
LABELS = {"apache": "apache-2"}


@lru_cache(maxsize=1)
def license_texts() -> tuple[tuple[str, str], ...]:
    """Label and full text of the common licences, from files named label-version."""
    files = sorted(f for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return tuple((LABELS.get(label := f.name.rsplit("-", 1)[0], label), f.read_text(encoding="utf-8")) for f in files)


@lru_cache(maxsize=2)
def cached_templates(texts: tuple[str, ...]) -> Templates:
    """The automaton, built once a worker."""
    return Templates(texts)


class Templates:
    """A generalised suffix automaton over the words of all templates."""

    def __init__(self, texts: Sequence[str]):
        words = hash_words([t.encode() for t in texts])
        self.sizes = np.diff(words.first).tolist()
        self.vocabulary = np.unique(words.hash)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary & np.uint64(0xFFFF)] = True
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> where the state's words first end in it
        for t in range(len(texts)):
            state = 0
            for at, word in enumerate(words.hash[words.first[t] : words.first[t + 1]].tolist(), 1):
                state = self._extend(state, word)
                self.ends[state].setdefault(t, at)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for t, at in self.ends[state].items():
                above[t] = min(at, above.get(t, at))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly state + word, split off target when that also stands for longer runs."""
        if self.length[target] == self.length[state] + 1:
            return target
        shorter = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = shorter
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = shorter
            state = self.link[state]
        return shorter

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def runs(self, hashes: np.ndarray, first: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
        """(text, start, end) of stretches of at least ``shortest`` template words."""
        known = self.maybe[hashes & np.uint64(0xFFFF)]
        at = np.flatnonzero(known)
        known[at] = np.isin(hashes[at], self.vocabulary)
        edge = np.diff(known.astype(np.int8), prepend=0, append=0) != 0
        inner = first[(first > 0) & (first < len(hashes))]
        edge[inner] |= known[inner]
        edges = np.flatnonzero(edge)
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if end - start >= shortest and known[start]:
                yield int(np.searchsorted(first, start, "right")) - 1, start, end

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each match that cannot be made longer."""
        state = length = 0
        for at, word in enumerate(words):
            before = (at, length, state)
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if before[1] and length <= before[1]:
                yield before
        if length:
            yield len(words), length, state

    def phrases(self, words: list[int], wanted: int) -> Iterator[tuple[int, int]]:
        """(template, start) of each occurrence of a whole template numbered below ``wanted``."""
        state = length = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            suffix = state
            while suffix > 0:
                for t, end in self.ends[suffix].items():
                    size = self.sizes[t]
                    if t < wanted and end == size and self.length[self.link[suffix]] < size <= min(length, self.length[suffix]):
                        yield t, at - size
                suffix = self.link[suffix]


def chain(matches: list[tuple[int, int, int, int]], size: int, gap: int) -> tuple[int, int, int]:
    """Best (covered words, start, end) of matches (start, end, template start, template end) chained in text order.

    A chain moves forward in the template, with at most ``gap`` other words between its matches.
    """
    covered = start = end = reached = 0
    best = (0, 0, 0)
    for s, e, ts, te in matches:
        if not covered or s > end + gap or ts == 0:
            covered, start, reached = 0, s, ts
        if te > reached or not covered:
            covered += te - max(ts, reached)
            end, reached = e, te
            best = max(best, (min(covered, size), start, end), key=lambda x: x[0])
    return best


def largest(spans: list[tuple[int, dict]]) -> list[dict]:
    """Of spans with their covered words, those that overlap no other that covers more."""
    taken: list[dict] = []
    for _, span in sorted(spans, key=lambda x: (-x[0], -x[1]["share"], x[1]["start"], x[1]["label"])):
        if all(span["end"] <= t["start"] or span["start"] >= t["end"] for t in taken):
            taken.append(span)
    return taken


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, shortest: int = 3, gap: int = 8, least_share: float = 0.7, least_words: int = 25) -> DataFrame:
    """Per document: doc_id, n_words and ``spans``, an array of (label, phrase, start, end, share).

    Positions count words from 0.  A span with ``phrase`` true is an occurrence of a
    phrase.  The others are chains of runs of ``shortest`` words or more that cover at
    least ``least_share``, or ``least_words``, of a notice or of a licence's full text; of those that overlap, the one that covers most words
    stands.  A null or empty text has no words; repeated rows
    give repeated results; other columns are ignored.
    """
    full = license_texts()
    labels = [*phrases.values(), *notices, *(label for label, _ in full)]
    texts = (*phrases, *notices.values(), *(text for _, text in full))
    count = len(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = cached_templates(texts)
        span = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int32()), ("end", pa.int32()), ("share", pa.float64())])
        least = min(shortest, *templates.sizes)
        for batch, rows in slices(batches):
            words = hash_words(rows)
            found: list[list[dict]] = [[] for _ in rows]
            matched: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {}
            chained: dict[int, list[tuple[int, dict]]] = {}
            for text, start, end in templates.runs(words.hash, words.first, least):
                at, stretch = start - int(words.first[text]), words.hash[start:end].tolist()
                for t, s in templates.phrases(stretch, count + len(notices)):
                    whole = {"label": labels[t], "phrase": t < count, "start": at + s, "end": at + s + templates.sizes[t], "share": 1.0}
                    if t < count:
                        found[text].append(whole)
                    else:  # a longer match with a full text would hide it
                        chained.setdefault(text, []).append((templates.sizes[t], whole))
                for e, length, state in templates.matches(stretch):
                    if length >= least:
                        for t, te in templates.ends[state].items():
                            if t >= count:
                                matched.setdefault((text, t), []).append((at + e - length, at + e, te - length, te))
            for (text, t), parts in matched.items():
                covered, s, e = chain(parts, templates.sizes[t], gap)
                if covered >= min(least_share * templates.sizes[t], least_words):
                    chained.setdefault(text, []).append((covered, {"label": labels[t], "phrase": False, "start": s, "end": e, "share": covered / templates.sizes[t]}))
            for text, spans in chained.items():
                found[text] += largest(spans)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array(found, pa.list_(span))], ["doc_id", "n_words", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, spans array<struct<label: string, phrase: boolean, start: int, end: int, share: double>>")
