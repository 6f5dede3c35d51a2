"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

Rather than searching each word for its next merge, a worker takes all new words
of a batch of documents at once. An inverted index leads from a merge to every
position in those words where its token pair stands. It is kept in rank order, so
merges are replayed from the front, and each touches only its own position and the
neighbours.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from sys import byteorder

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlink.llm.text import Memo, chunks_of, in_groups
from basketlink.llm.workers import ship_package

# How the rank files' vocabularies split text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words merged together: few enough for their index to stay small and quick.
BLOCK = 200
# The most chunks of text that a worker remembers.
CHUNKS_HELD = 200_000
# Characters that are encoded, and tokens that are decoded, before their results are handed on.
GROUP = 2_000_000


def merges_of(ranks: dict[bytes, int]) -> dict[int, int]:
    """The rank of the token that two neighbours merge into, keyed by ``left << 32 | right``."""
    return {
        ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }


class ByteBpe:
    """A vocabulary of token bytes by rank; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.merges = merges_of(ranks)
        self.split = regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)])
        self.ids_of = Memo(self._encode_chunks, CHUNKS_HELD)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as native 32-bit integers, all words merged together in rank order."""
        text = np.frombuffer(b"".join(words), np.uint8)
        size = len(text)
        ends = np.cumsum([len(w) for w in words])
        starts = np.append(0, ends[:-1])
        # One position past the text stands for "no neighbour".
        tokens = [*self.single[text].tolist(), -1]
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = before[starts] = size
        after, before = after.tolist(), before.tolist()
        # The merge possible at each position, and the index of positions by merge.
        possible = np.append(self.byte_pairs[text[:-1], text[1:]], [-1, -1])
        possible[ends - 1] = -1
        places = np.flatnonzero(possible >= 0)
        index = np.sort(possible[places] * size + places).tolist()
        possible = possible.tolist()
        merge = self.merges.get
        while index:
            place = heappop(index)
            rank = place // size
            i = place - rank * size
            # An earlier merge may have taken either token of this place.
            if possible[i] != rank:
                continue
            j = after[i]
            tokens[i], tokens[j] = rank, -1
            possible[i] = possible[j] = -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                possible[i] = new = merge(rank << 32 | tokens[k], -1)
                if new >= 0:
                    heappush(index, new * size + i)
            h = before[i]
            if h < size:
                possible[h] = new = merge(tokens[h] << 32 | rank, -1)
                if new >= 0:
                    heappush(index, new * size + h)
        left = np.array(tokens[:-1], np.int32)
        kept = left >= 0
        ids = left[kept].tobytes()
        bounds = np.append(0, 4 * np.cumsum(kept)[ends - 1]).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        # A chunk of letters after at most one space is a piece already.
        pieces = [[c.encode()] if c.removeprefix(" ").isalpha() else [p.encode() for p in self.split(c)] for c in chunks]
        distinct = set().union(*pieces)
        ids = {p: self.ranks[p].to_bytes(4, byteorder) for p in distinct & self.ranks.keys()}
        rest = list(distinct - ids.keys())
        for i in range(0, len(rest), BLOCK):
            block = rest[i : i + BLOCK]
            ids.update(zip(block, self.replay(block)))
        return [b"".join(map(ids.__getitem__, ps)) for ps in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as native 32-bit integers."""
        encoded = []
        for group in in_groups(texts):
            chunks = [chunks_of(t) for t in group]
            self.ids_of.learn(set().union(*chunks))
            encoded += [b"".join(map(self.ids_of.__getitem__, c)) for c in chunks]
        return encoded

def ranks_in(path: str) -> dict[bytes, int]:
    """The tokens of a rank file by their bytes."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines)
        return {base64.b64decode(p[0]): int(p[1]) for p in pairs if p}


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder for the vocabulary at ``path``, made once per worker process."""
    return ByteBpe(ranks_in(path))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each token of the vocabulary at ``path``, which is all that decoding needs."""
    return {rank: token for token, rank in ranks_in(path).items()}


def encode_documents(docs: DataFrame, ranks_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` (array of int), the tokens of each whole text.

    ``ranks_file`` must be readable on every worker. Null and empty texts get an
    empty array. No special tokens are added or recognised. A column that already
    has the name ``ids`` is replaced.
    """

    ship_package(docs)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(ranks_file)
        for texts in batches:
            for group in in_groups((t.as_py() or "" for t in texts), GROUP):
                encoded = bpe.encode(group)
                ends = np.cumsum([0] + [len(e) // 4 for e in encoded], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return docs.withColumn(ids, encode.asNondeterministic()(F.col(text)))


def decode_documents(docs: DataFrame, ranks_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded`` (binary), the bytes that the tokens in ``ids`` stand for.

    Null ids give no bytes.
    """

    ship_package(docs)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = token_bytes(ranks_file).__getitem__
        for ids in batches:
            ids = ids.fill_null([])
            ends = ids.offsets.to_numpy()
            tokens = ids.values.to_numpy(zero_copy_only=False)
            # Rows are handed on whenever so many tokens are decoded.
            cuts = [0, *np.flatnonzero(np.diff(ends // GROUP)) + 1, len(ids)]
            for low, high in zip(cuts, cuts[1:]):
                some = zip(ends[low:high], ends[low + 1 : high + 1])
                if low < high:
                    yield pa.array([b"".join(map(bytes_of, tokens[a:b].tolist())) for a, b in some], pa.binary())

    return docs.withColumn(decoded, decode.asNondeterministic()(F.col(ids)))
