"""Find license phrases and short license notices in documents, typos included.

Text is reduced to lower-case words. Fixed phrases are looked up as they stand.
A notice may differ by a few edits: it is cut into one part more than edits are
allowed, so at least one part must occur unchanged. One automaton finds all parts
of all notices in a single pass, and only around those finds does the regex
library's bounded-error matching decide and give the span.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlink.llm.columns import OTHERS, restored, set_aside
from basketlink.llm.text import struct
from basketlink.llm.workers import ship_package

# Phrases that name a license, as words, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """A license notice as lower-case words, and how many edits it may differ by."""

    label: str
    words: str
    edits: int


# Opening or characteristic sentences of common licenses.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", 4),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("mit", "released under the mit license", 2),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("gpl", "this program is free software you can redistribute it and or modify it", 5),
    Notice("gpl", "under the terms of the gnu general public license", 4),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license", 4),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 6),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", 5),
    Notice("creative-commons", "licensed under a creative commons attribution", 4),
)

# Every ASCII character but letters and digits separates words; A-Z become a-z.
_FOLD = bytes(
    b if chr(b).isdigit() or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)
)


def fold(text: str) -> list[bytes]:
    """The lower-case words of ``text``: runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(_FOLD).split()


def parts_of(notice: Notice) -> list[tuple[int, str]]:
    """``notice`` cut into ``edits + 1`` parts of about equal length, with their offsets."""
    n = notice.edits + 1
    cuts = [len(notice.words) * k // n for k in range(n + 1)]
    return [(a, notice.words[a:b]) for a, b in zip(cuts, cuts[1:])]


class Scanner:
    """Finds phrases and notices in folded text."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = notices
        self.patterns = [regex.compile(f"(?b)(?:{regex.escape(n.words)}){{e<={n.edits}}}") for n in notices]
        parts: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(notices):
            for offset, part in parts_of(notice):
                parts.setdefault(part, []).append((k, offset))
        self.parts = ahocorasick.Automaton()
        for part, owners in parts.items():
            self.parts.add_word(part, (len(part), owners))
        self.parts.make_automaton()

    def phrase_places(self, padded: str) -> list[tuple[int, str]]:
        """Word position and label of each place where a phrase stands."""
        places = []
        for phrase, label in PHRASES.items():
            at, counted, word = padded.find(f" {phrase} "), 0, 0
            while at >= 0:
                word += padded.count(" ", counted, at)
                counted = at
                places.append((word, label))
                at = padded.find(f" {phrase} ", at + 1)
        return places

    def notice_spans(self, text: str) -> list[tuple[int, int, str, int]]:
        """Start, end, label and edits of each notice in the folded ``text``."""
        windows: dict[int, list[list[int]]] = {}
        for end, (length, owners) in self.parts.iter(text):
            for k, offset in owners:
                notice = self.notices[k]
                start = end + 1 - length - offset
                low, high = max(0, start - notice.edits), start + len(notice.words) + notice.edits
                near = windows.setdefault(k, [])
                if near and low <= near[-1][1]:
                    near[-1][0], near[-1][1] = min(low, near[-1][0]), max(high, near[-1][1])
                else:
                    near.append([low, high])
        spans = []
        for k, near in windows.items():
            for low, high in near:
                for m in self.patterns[k].finditer(text, low, min(high, len(text))):
                    notice = self.notices[k]
                    spans.append((m.start(), m.end(), notice.label, sum(m.fuzzy_counts), len(notice.words)))
        return sorted(spans)


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    """The scanner for the built-in notices, made once per worker process."""
    return Scanner()


def scan(text: str | None) -> dict:
    """License evidence in one text."""
    words = fold(text or "")
    folded = b" ".join(words).decode()
    places = scanner().phrase_places(f" {folded} ")
    spans = scanner().notice_spans(folded)
    exact = {label for _, label in places}
    certainty = [1.0] * bool(places) + [max(0.0, 1 - 2 * edits / length) for *_, edits, length in spans]
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": min(places)[0] if places else None,
        "last_word": max(places)[0] if places else None,
        "base_labels": ",".join(sorted(exact)),
        "labels": ",".join(sorted(exact | {span[2] for span in spans})),
        "score": max(certainty, default=0.0),
        "spans": [dict(zip(("start", "end", "label", "edits"), s)) for s in spans],
    }


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string()), ("edits", pa.int32())])
_FIELDS = {
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN),
}
_TYPE = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<start int, end int, label string, edits int>>"
)


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the license evidence of each whole text; one pass, no shuffle.

    ``n_base`` counts the places of the fixed phrases, ``first_word`` and
    ``last_word`` are the word positions of the outermost ones. ``labels`` adds
    those of fuzzy notices, whose ``spans`` refer to the text's lower-case words
    joined by single spaces. ``score`` is 1 for an exact phrase and falls with a
    notice's edits. Null texts count as empty and get no labels and score 0.
    Columns that carry the name of a result column are replaced.
    """

    ship_package(docs)
    @F.arrow_udf(_TYPE)
    def scanned(texts: pa.Array) -> pa.Array:
        found = [scan(t.as_py()) for t in texts]
        return struct(**{k: pa.array([x[k] for x in found], t) for k, t in _FIELDS.items()})

    aside = set_aside(docs, text=text)
    found = aside.select("text", OTHERS, scanned.asNondeterministic()("text").alias("found"))
    names = [c for c in docs.columns if c not in _FIELDS]
    return restored(found, [*names, *_FIELDS], {text: F.col("text")} | {c: F.col(f"found.{c}") for c in _FIELDS})
