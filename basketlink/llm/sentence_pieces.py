"""SentencePiece encoding of merge-type models by backtracking.

A text's merges end in the one sequence of pieces in which every two neighbours are
*compatible*: merging their joined characters anew gives the same two pieces. So the
text is read from the left. At each place the longest piece is tried first, then its
shorter prefixes. Where none is compatible with the piece before, that piece gives
way to a shorter one, and the place is marked as failed and never visited again. An
Aho-Corasick automaton finds the longest pieces of all places in one pass.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketlink.llm.text import Memo, in_groups, struct
from basketlink.llm.workers import ship_package

SPACE = "▁"

# The most chunks and pairs of pieces that a worker remembers.
CHUNKS_HELD = 200_000
PAIRS_HELD = 400_000


def chunk_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text where no piece can reach across, so that each chunk is encoded alone.

    A chunk ends before spaces, and between a letter or digit and a mark that no piece
    has after one. Where pieces do reach over spaces, the whole text is one chunk.
    """
    pairs = {(a, b) for piece in pieces for a, b in zip(piece, piece[1:])}
    if any(b == SPACE != a for a, b in pairs):
        return re.compile(r"(?s).+")
    joined = "|".join(f"(?<={re.escape(a)}){re.escape(b)}" for a, b in sorted(pairs) if a.isalnum() and not b.isalnum())
    marks = rf"(?:[^\w{SPACE}]|_)*+"
    return re.compile(rf"{SPACE}*+{marks}(?:[^\W_]++(?:(?:{joined or '(?!)'}){marks})?)*+")


class Fitting(dict):
    """Whether two pieces are compatible, by their ids; remembered within bounds."""

    def __init__(self, check: Callable[[int, int], bool]):
        super().__init__()
        self.check = check

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= PAIRS_HELD:
            self.clear()
        self[pair] = fits = self.check(*pair)
        return fits


class MergePieces:
    """The pieces of a merge-type model with byte fallback, and its exact encoding.

    A character without a piece of its own stands as a negative number, ``-1`` less its
    code point, until it is written as bytes.
    """

    def __init__(self, model_file: str):
        self.processor = model = SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        in_bytes = {model.id_to_piece(i): i for i in every if model.is_byte(i)}
        if len(in_bytes) != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        self.byte_ids = [in_bytes[f"<0x{b:02X}>"] for b in range(256)]
        ids = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.piece_of = {i: model.id_to_piece(i) for i in ids}
        self.score_of = {self.piece_of[i]: model.get_score(i) for i in ids}
        # Pieces that merging really ends in, and for each the next shorter one that starts it.
        self.id_of = {p: i for i, p in self.piece_of.items() if self.merged(p) == [p]}
        self.length_of = {i: len(p) for p, i in self.id_of.items()}
        self.shorter = {i: self._prefix(p) for p, i in self.id_of.items()}
        self.automaton = ahocorasick.Automaton()
        # A place without a match holds a single character.
        for piece, i in self.id_of.items():
            if len(piece) > 1:
                self.automaton.add_word(piece, (len(piece) - 1, i))
        self.automaton.make_automaton()
        self.chunks = chunk_pattern([*self.score_of]).findall
        # A character that no piece holds keeps matches within one chunk.
        held = set().union(*self.score_of)
        self.gap = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in held)
        self.fitting = Fitting(self.fits)
        self.ids_of = Memo(self._encode_chunks, CHUNKS_HELD)

    def merged(self, text: str) -> list[str]:
        """Pieces left when the best-scored neighbours are merged until none can be, leftmost first."""
        parts = list(text)
        score, none = self.score_of.get, float("-inf")
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            i = scores.index(best)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], none)
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], none)
        return parts

    def single(self, character: str) -> int:
        return self.id_of.get(character, -1 - ord(character))

    def text_of(self, i: int) -> str:
        return self.piece_of[i] if i >= 0 else chr(-1 - i)

    def _prefix(self, piece: str) -> int | None:
        for end in range(len(piece) - 1, 1, -1):
            if piece[:end] in self.id_of:
                return self.id_of[piece[:end]]
        return self.single(piece[0]) if len(piece) > 1 else None

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces anew gives these pieces again."""
        one, other = self.text_of(left), self.text_of(right)
        return self.merged(one + other) == [one, other]

    def _pieces(self, text: str, longest: list[int | None]) -> list[int]:
        """The pieces of ``text``, given the longest piece at each of its places."""
        pieces: list[int] = []
        fitting, length = self.fitting, self.length_of.get
        failed = None
        place, last = 0, None
        while place < len(text):
            piece = longest[place]
            if piece is None:
                piece = self.single(text[place])
            while True:
                after = place + length(piece, 1)
                if (last is None or fitting[last, piece]) and not (failed and failed[after >> 3] >> (after & 7) & 1):
                    break
                piece = self.shorter.get(piece)
                while piece is None:
                    failed = failed or bytearray((len(text) >> 3) + 1)
                    failed[place >> 3] |= 1 << (place & 7)
                    piece = pieces.pop()
                    place -= length(piece, 1)
                    last = pieces[-1] if pieces else None
                    piece = self.shorter.get(piece)
            pieces.append(piece)
            place, last = after, piece
        return pieces

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        text = self.gap.join(chunks)
        longest: list[int | None] = [None] * len(text)
        # Matches come in order of their ends, so the longest of a place is its last.
        for end, (before, piece) in self.automaton.iter(text):
            longest[end - before] = piece
        start = 0
        for chunk in chunks:
            end = start + len(chunk)
            ids = self._pieces(chunk, longest[start:end])
            if ids and min(ids) < 0:
                ids = [i for p in ids for i in ([p] if p >= 0 else [self.byte_ids[b] for b in self.text_of(p).encode()])]
            yield array("i", ids).tobytes()
            start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as native 32-bit integers."""
        chunks = [self.chunks(self.processor.normalize(t)) for t in texts]
        self.ids_of.learn(set().union(*chunks))
        return [b"".join(map(self.ids_of.__getitem__, c)) for c in chunks]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """The texts that such ids stand for."""
        return self.processor.decode([np.frombuffer(e, np.int32).tolist() for e in encoded], num_threads=1)


@lru_cache(maxsize=2)
def load(model_file: str) -> MergePieces:
    """The model at ``model_file``, read once per worker process."""
    return MergePieces(model_file)


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", name: str = "pieces") -> DataFrame:
    """Add column ``name``: a struct of ``ids`` (array of int) and ``decoded``, the text they stand for.

    ``model_file`` must be readable on every worker and hold a merge-type model with
    byte fallback. Whole texts are encoded, a few at a time, whatever their length;
    null and empty ones get no ids and decode to an empty text. Begin and end pieces
    are not added, and their names within a text are ordinary text. Repeated rows are
    encoded alike, an empty table stays empty, and a column that already has the name
    ``name`` is replaced.
    """
    ship_package(docs)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load(model_file)
        for texts in batches:
            for group in in_groups(t.as_py() or "" for t in texts):
                encoded = model.encode(group)
                ends = np.cumsum([0] + [len(e) // 4 for e in encoded], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield struct(ids=ids, decoded=pa.array(model.decode(encoded), pa.string()))

    return docs.withColumn(name, encode.asNondeterministic()(F.col(f"`{text}`")))
