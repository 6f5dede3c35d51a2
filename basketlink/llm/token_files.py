"""Corpora as token files for training: one compressed wavelet matrix per shard.

A shard is an Arrow file with Zstandard-compressed buffers and a single row: the
ids and lengths of its documents, and the bit planes of their tokens laid end to
end. Shards follow each other in document order.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlink.llm.files import new_folder, one_task_each, open_existing, open_new, saved
from basketlink.llm.text import ASCII_SPACE, Memo
from basketlink.llm.wavelet import WaveletMatrix
from basketlink.llm.workers import ship_package

SHARD_TOKENS = 8_000_000


# Text encoded at a time, in bytes. The more it is, the fewer distinct chunks are looked up again.
GROUP = 16_000_000


def _kinds() -> np.ndarray:
    """For each byte: 1 white space, 2 letter, 3 mark, 4 digit or control character (all ASCII), 0 others."""
    kinds = np.zeros(256, np.uint8)
    for byte in range(128):
        char = chr(byte)
        kinds[byte] = 1 if char in ASCII_SPACE else 2 if char.isalpha() else 3 if char in string.punctuation else 4
    return kinds


KINDS = _kinds()


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 text can be cut without changing its tokens, one flag per byte.

    Byte-level BPE patterns never let a piece reach from a visible character over into
    white space, nor from a letter into a punctuation mark. After characters of more than
    one byte there is a cut only where the first byte rules out Unicode's white space.
    """
    kinds = KINDS[data]
    starts = np.zeros(len(data), bool)
    before, here = kinds[:-1], kinds[1:]
    starts[1:] = (here == 1) & (before > 1) | (here == 3) & (before == 2)
    two = (here[1:] == 1) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    starts[2:] |= two
    first = data[:-3]
    starts[3:] |= (here[2:] == 1) & ((first == 0xE0) | (first >= 0xE4) & (first < 0xF0))
    return starts


class DocumentEncoder:
    """Encodes texts with a tokenizer file, each distinct chunk of text once.

    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        # Spark runs one task per core; the library's own threads would compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        lengths = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        # The vocabulary writes each byte as one character.
        self.token_bytes = np.array([lengths.get(i, 0) for i in range(max(lengths) + 1)])
        self.ids_of = Memo(self._encode)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk. Chunks that can follow one another in a text are encoded as one."""
        ids = {}
        follow = [c for c in chunks if c[0] in ASCII_SPACE and not c[-1].isspace()]
        for low in range(0, len(follow), 2000):
            some = follow[low : low + 2000]
            tokens = self._ids(["".join(some)])[0]
            chunk_ends = np.cumsum([len(c.encode()) for c in some])
            ends = np.searchsorted(np.cumsum(self.token_bytes[tokens]), chunk_ends) + 1
            ids.update(zip(some, (tokens[a:b].tobytes() for a, b in zip([0, *ends], ends))))
        alone = [c for c in chunks if c not in ids]
        for low in range(0, len(alone), 2000):
            some = alone[low : low + 2000]
            ids.update(zip(some, (tokens.tobytes() for tokens in self._ids(some))))
        return [ids[c] for c in chunks]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in encoded]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The texts' ids in a row and each text's number of ids, for some texts after others.

        Chunks are numbered first, so only distinct ones are looked up; their ids are then
        laid out by number.
        """
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        cuts = [0, *np.flatnonzero(np.diff(offsets[1:] // GROUP)) + 1, len(texts)]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                bounds = offsets[low : high + 1]
                yield self._encode_group(data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def _encode_group(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
        starts = chunk_starts(data)
        starts[bounds[bounds < len(data)]] = True
        starts = np.append(np.flatnonzero(starts), len(data))
        chunks = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        numbered = chunks.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.ids_of.learn(distinct)
        ids = [*map(self.ids_of.__getitem__, distinct)]
        ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
        by_number = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(ids), np.uint32)))
        laid_out = by_number.take(numbered.indices)
        # Every text's bounds are starts of chunks.
        at = laid_out.offsets.to_numpy()[np.searchsorted(starts, bounds)]
        return laid_out.flatten().to_numpy(), np.diff(at)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> DocumentEncoder:
    """The encoder for a tokenizer file, made once per worker process."""
    return DocumentEncoder(tokenizer_file)


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """The columns of several batches at a time, together of about ``GROUP`` bytes."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(b.nbytes for b in some) >= GROUP:
            yield [pa.concat_arrays(column) for column in zip(*(b.columns for b in some))]
            some = []
    if some:
        yield [pa.concat_arrays(column) for column in zip(*(b.columns for b in some))]


def write_shard(folder: str, ids: list[pa.Array], lengths: list[np.ndarray], tokens: list[np.ndarray]) -> tuple[str, int]:
    """Write one shard; returns its location and number of tokens."""
    matrix = WaveletMatrix.of(np.concatenate(tokens))
    docs = pa.concat_arrays(ids)
    row = pa.table({
        "ids": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
        "lengths": pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
        "planes": pa.array([matrix.packed], pa.list_(pa.large_binary())),
    })
    path, stream = open_new(folder, ".arrow")
    with stream, pa.ipc.new_stream(stream, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(row)
    return path, matrix.size


def read_shard(path: str) -> tuple[pa.Array, np.ndarray, WaveletMatrix]:
    """Document ids, their lengths in tokens, and the tokens of one shard."""
    with open_existing(path) as stream, pa.ipc.open_stream(stream) as rows:
        row = rows.read_all().combine_chunks()
    lengths = row["lengths"].chunk(0).values.to_numpy()
    planes = row["planes"].chunk(0).values.to_pylist()
    return row["ids"].chunk(0).values, lengths, WaveletMatrix(planes, int(lengths.sum()))


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and write them in order of their id.

    Returns the manifest: ``path``, ``n_tokens`` and ``start``, the tokens of all
    shards before. Null texts count as empty, null ids come first, and rows of one
    id follow each other in order of their text's hash. A document is never split, so a
    shard can exceed ``shard_tokens`` by one document. An empty table gives an
    empty manifest.
    """
    ship_package(docs)
    folder = new_folder(docs.sparkSession, "token-files")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = number = 0

        def flush() -> pa.RecordBatch:
            path, n_tokens = write_shard(folder, *map(list, zip(*held)))
            return pa.RecordBatch.from_pylist([{"task": task, "number": number, "path": path, "n_tokens": n_tokens}])

        for docs, texts in gathered(batches):
            for tokens, lengths in encoder(tokenizer_file).encode(texts):
                tokens = np.insert(tokens, np.cumsum(lengths), end_id)
                lengths = lengths + 1
                while len(lengths):
                    ends = np.cumsum(lengths)
                    # As many documents as it takes to fill the shard.
                    n = min(int(np.searchsorted(ends, shard_tokens - size)) + 1, len(ends))
                    held.append((docs[:n], lengths[:n], tokens[: ends[n - 1]]))
                    docs, lengths, tokens = docs[n:], lengths[n:], tokens[ends[n - 1] :]
                    size += int(ends[n - 1])
                    if size >= shard_tokens:
                        yield flush()
                        held, size, number = [], 0, number + 1
        if held:
            yield flush()

    # Sorting samples its keys, so whole texts should not be among them.
    ordered = docs.select(F.col(id_column), F.col(text)).orderBy(F.col(id_column).asc_nulls_first(), F.xxhash64(text))
    written = saved(ordered.mapInArrow(write, "task long, number long, path string, n_tokens long"), "token-manifest")
    # One row per shard, so the running total over all of them is small.
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return written.select("path", "n_tokens", start.alias("start"))


def read_token_files(manifest: DataFrame, id_column: str = "doc_id", id_type: str = "long") -> DataFrame:
    """One row per document: its id, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers as binary."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                docs, lengths, matrix = read_shard(shard["path"])
                tokens = matrix.tokens().astype("<u4")
                ends = np.cumsum(lengths)
                for low in range(0, len(docs), 1000):
                    some = slice(low, low + 1000)
                    ids = [tokens[e - n : e].tobytes() for e, n in zip(ends[some], lengths[some])]
                    yield pa.RecordBatch.from_arrays(
                        [docs[some], pa.array(shard["start"] + ends[some] - lengths[some]), pa.array(lengths[some]),
                         pa.array(ids, pa.binary())],
                        [id_column, "start", "n_tokens", "ids"],
                    )

    ship_package(manifest)
    schema = f"`{id_column}` {id_type}, start long, n_tokens long, ids binary"
    return one_task_each(manifest).mapInArrow(read, schema)
