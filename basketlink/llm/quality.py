"""Line-first cleaning of documents.

Every line is judged on its own: does it read like a sentence, or is it a menu,
a row of symbols, a stutter or a site's boilerplate? Failing lines go. A document
that is too short or repeats itself, or that loses too many of its words with
those lines, goes as a whole.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlink.llm.columns import restored, set_aside
from basketlink.llm.text import ASCII_SPACE, struct
from basketlink.llm.workers import ship_package

SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Marks that end a sentence, also before closing quotes and brackets.
_SENTENCE_END = re.compile(r"[.!?…。！？:;](?=[\s\"'”’»)\]]|$)")
# Marks that stand alone between the entries of a menu or breadcrumb trail.
_MENU_MARKS = {x.encode() for x in "|»›·•>"}
# What sites print on every page.
_BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "cookie settings", "uses cookies", "we use cookies", "enable javascript", "sign up for our newsletter",
    "skip to content", "skip to main content", "back to top", "click here to",
)
# Tails that mark a word as decorated.
_TAILS = tuple(x.encode() * 2 for x in "#*$%&!")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules.

    ``min_words``: shorter documents go. ``max_repeat_percent``: share of words
    inside repeated 8-word windows. ``max_lost_share``: share of words that may go
    with failing lines. ``long_line``: lines of so many words need a sentence end.
    ``max_marked_share``: share of a line's words that may carry symbol tails,
    stand beside menu marks or repeat the word before.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_share: float = 0.3
    long_line: int = 12
    max_marked_share: float = 0.3


def has_boilerplate(text: str) -> bool:
    folded = text.lower()
    return any(phrase in folded for phrase in _BOILERPLATE)


def line_fault(line: str, rules: LineRules, look_for_boilerplate: bool = True) -> str | None:
    """The first rule that ``line`` breaks: menu, symbols, stutter, boilerplate or
    punctuation; None for a good line.

    ``look_for_boilerplate`` may be False where the whole text is known to hold none."""
    raw = line.encode()
    words = raw.split()
    limit = max(2, rules.max_marked_share * len(words))
    if not _MENU_MARKS.isdisjoint(words) and sum(map(_MENU_MARKS.__contains__, words)) >= limit:
        return "menu"
    if any(x in raw for x in _TAILS) and sum(x.endswith(_TAILS) for x in words) >= limit:
        return "symbols"
    if sum(map(eq, words, words[1:])) >= limit:
        return "stutter"
    if look_for_boilerplate and len(words) <= 40 and has_boilerplate(line):
        return "boilerplate"
    if len(words) >= rules.long_line and not _SENTENCE_END.search(line):
        return "punctuation"
    return None


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in 8-word windows occurring at least twice."""
    starts = len(words) - WINDOW + 1
    if starts < 2:
        return 0
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(starts, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashed[k : k + starts]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    # Equal hashes only nominate windows; the words themselves decide.
    nominated = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    texts = [tuple(words[i : i + WINDOW]) for i in nominated]
    counts = Counter(texts)
    edges = np.zeros(len(words) + 1, np.int64)
    for i, window in zip(nominated, texts):
        if counts[window] > 1:
            edges[i] += 1
            edges[i + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def judge(text: str | None, rules: LineRules) -> dict:
    """Statistics, verdict and cleaned text of one document."""
    text = text or ""
    words = text.encode().split()
    lines = text.split("\n")
    worded = [x for x in lines if x.strip(ASCII_SPACE)]
    repeated = repeated_window_words(words)
    failed = len(words) < rules.min_words or 100 * repeated > rules.max_repeat_percent * len(words)
    boilerplate = has_boilerplate(text)
    good = [x for x in lines if line_fault(x, rules, boilerplate) is None]
    clean = "\n".join(good)
    lost = len(words) - len(clean.encode().split())
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, ASCII_SPACE)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(worded) - len(set(worded)),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "kept": not failed and lost <= rules.max_lost_share * len(words),
        "n_lost_words": lost,
        "clean_text": clean,
    }


_FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "n_lost_words": pa.int64(),
    "clean_text": pa.string(),
}
_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lost_words long, clean_text string"
)


def judge_documents(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add each document's statistics, verdict ``kept`` and ``clean_text``.

    One pass over the rows, without a shuffle. A null text counts as empty: no
    words, not kept. Repeated rows are judged alike. Input columns that carry the
    name of a result column are replaced.
    """

    ship_package(docs)
    @F.arrow_udf(_TYPE)
    def judged(texts: pa.Array) -> pa.Array:
        found = [judge(x.as_py(), rules) for x in texts]
        return struct(**{k: pa.array([x[k] for x in found], t) for k, t in _FIELDS.items()})

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in _FIELDS]
    return docs.select(*rest, judged.asNondeterministic()(F.col(text)).alias("_judged")).select(
        *rest, "_judged.*"
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Documents that pass, without their failing lines; same columns as ``docs``.

    ``n_chars``, where present, is brought in line with the new text; all other columns
    stay as they are, whatever their names. Null and empty texts are not kept, repeated
    rows are judged alike, and an empty table stays empty.
    """
    judged = judge_documents(set_aside(docs, text="text"), "text", rules).where("kept")
    known = {"text": F.col("clean_text")}
    if "n_chars" in docs.columns:
        known["n_chars"] = F.length("clean_text").cast("long")
    return restored(judged, docs.columns, known)
