"""SentencePiece encoding against the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from basketlink.llm import sentence_pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(pieces):
    rng = random.Random(8)
    parts = ["▁", " ", "  ", "\n", "\t", "a", "b", "the", "ing", "é", "中", "文", "😀", "(", "'s", ".", "²", "\x00", "</", "s>", "_", ""]
    for _ in range(2000):
        yield "".join(rng.choices(parts, k=rng.randrange(25)))
        yield "".join(rng.choices(pieces, k=rng.randrange(6)))
    yield from ["", "<s>", "<0x0A>", "a" * 5000, " " * 3000, "中文" * 2000, "word " * 3000]


def test_ids_equal_the_library(model_file, documents):
    library = SentencePieceProcessor(model_file=model_file)
    texts = [*odd_texts([*sentence_pieces.load(model_file).id_of]), None, None]
    docs = documents(enumerate(texts)).withColumnRenamed("source", "pieces")
    found = sentence_pieces.encode_documents(docs, model_file).select("text", "pieces").collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.pieces.ids == library.encode(row.text or "")
        assert row.pieces.decoded == library.decode(row.pieces.ids)
    assert sentence_pieces.encode_documents(documents([]), model_file).count() == 0


def test_failed_places_are_given_up():
    # With these scores the longest pieces lead astray: "abc" is a piece, but "cd" merges first.
    class Small(sentence_pieces.MergePieces):
        def __init__(self, pieces):
            self.piece_of = dict(enumerate(pieces))
            self.score_of = {p: -i for i, p in enumerate(pieces)}
            self.id_of = {p: i for i, p in self.piece_of.items() if self.merged(p) == [p]}
            self.length_of = {i: len(p) for p, i in self.id_of.items()}
            self.shorter = {i: self._prefix(p) for p, i in self.id_of.items()}
            self.fitting = sentence_pieces.Fitting(self.fits)

    small = Small(["a", "b", "c", "d", "cd", "ab", "abc", "de", "cde", "bcd"])
    rng = random.Random(3)
    for text in ["abcd", "abcde", *("".join(rng.choices("abcdex", k=12)) for _ in range(3000))]:
        longest = [max((i for p, i in small.id_of.items() if text.startswith(p, k)), key=small.length_of.get, default=None)
                   for k in range(len(text))]
        assert [*map(small.text_of, small._pieces(text, longest))] == small.merged(text)


def test_chunks_join_to_the_text():
    pattern = sentence_pieces.chunk_pattern(["▁a", "b.", "(", "x_"])
    text = "▁a(b.c,▁▁d_e▁"
    assert [c for c in pattern.findall(text) if c] == ["▁a", "(b.c", ",", "▁▁d", "_e", "▁"]
    assert sentence_pieces.chunk_pattern(["a▁b"]).findall(text) == [text]
