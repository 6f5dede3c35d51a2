"""Small text helpers that several corpus operators share.

A *word* is a run of characters outside ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). ``bytes.split()`` splits UTF-8
text in exactly this way, and ``bytes.lower()`` lower-cases A-Z alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

ASCII_SPACE = " \t\n\x0b\x0c\r"

# White space as Unicode defines it. Python's own \s also takes in the control
# characters U+001C to U+001F, which tokenizers treat as ordinary symbols.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Latin letters, and the ASCII marks that end a run of them in every BPE split pattern.
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_MARKS = r"!-/:-@\[-`{-~"
_CHUNK = re.compile(
    f"[{_SPACE}]*[{_LATIN}]++(?![^{_SPACE}{_MARKS}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
)

# The most entries that a worker remembers.
MEMO_ENTRIES = 400_000


def words_of(text: str) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z lower-cased."""
    return text.encode().lower().split()


def chunks_of(text: str) -> list[str]:
    """``text`` cut before each run of white space, and between a word and its punctuation.

    Byte-level BPE patterns never let a piece reach from a visible character over into
    the white space after it, nor from a letter into a punctuation mark, so each chunk
    can be encoded alone.
    """
    return _CHUNK.findall(text)


def in_groups(texts: Iterable[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    """``texts`` in groups of about so many characters, to bound what is held at once."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= characters:
            yield group
            group, held = [], 0
    if group:
        yield group


class Memo(dict):
    """Remembers a function's results per key, filled for many new keys at once.

    Beyond ``entries`` it forgets the later half of its entries and keeps the
    earlier one, since common words turn up first. So its memory is bounded whatever
    the vocabulary of the corpus.
    """

    def __init__(self, compute: Callable[[list], Iterable], entries: int = MEMO_ENTRIES):
        super().__init__()
        self.compute = compute
        self.entries = entries

    def learn(self, keys: Iterable) -> None:
        if len(self) > self.entries:
            for key in [*self][self.entries // 2 :]:
                del self[key]
        if new := [k for k in keys if k not in self]:
            self.update(zip(new, self.compute(new)))


def struct(**columns: pa.Array) -> pa.StructArray:
    """Named Arrow columns as one struct array, the result of an Arrow UDF."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
