"""Operators that look at each document alone."""

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from basketlink.llm import bpe, language, licenses, quality, token_files
from basketlink.llm.wavelet import WaveletMatrix

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")

PROSE = " ".join(f"Part {i} tells number {i * i} about item {i + 70}." for i in range(12))


def odd_texts():
    rng = random.Random(4)
    letters = "ab  \n\t'st re!?12²é中文я”अ\xa0\u3000\u2028😀\x1c\x85_x́"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(400)]
    return [*texts, None, "", "<|endoftext|> is plain text here", "a" * 3000, "word " * 3000]


def test_quality_rules(documents):
    menu = " | ".join(["Home", "News", "Sport", "Weather"] * 8)
    rows = [(1, PROSE), (2, PROSE + "\n" + menu), (3, menu + "\n" + "Good line here."), (4, None), (5, "too short"),
            (6, "the same eight words come back again now. " * 9), (1, PROSE)]
    found = quality.judge_documents(documents(rows).withColumnRenamed("source", "kept")).collect()
    assert sorted((r.doc_id, r.kept) for r in found) == [
        (1, True), (1, True), (2, False), (3, False), (4, False), (5, False), (6, False)]
    assert {r.doc_id: r.base_failed for r in found}[3] is True
    long_text = "\n".join([PROSE.replace("number", f"number{k}").replace("tells", f"tells{k}").replace("about", f"about{k}") for k in range(9)])
    kept = quality.clean_documents(documents([(7, long_text + "\n" + menu)])).collect()
    assert [r.text for r in kept] == [long_text]
    assert quality.clean_documents(documents([])).count() == 0


def test_license_scan(documents):
    rows = [(1, "Released under the MIT License, or the mit-license."), (2, "Licenced under the Apach License, Version 2.0"),
            (3, None), (4, "A permit is no license."), (5, "CC BY CC-BY")]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(rows)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 3, 7, "mit")
    assert (found[2].n_base, found[2].labels) == (0, "apache-2.0") and 0 < found[2].score < 1
    assert found[2].spans[0].edits == 2
    assert (found[3].n_words, found[3].labels, found[3].score) == (0, "", 0.0)
    assert found[4].labels == "" and found[5].n_base == 2


@needs_tokenizers
def test_bpe_equals_tiktoken_and_decodes(documents):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.load(path).ranks
    expected = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    found = bpe.decode_documents(bpe.encode_documents(documents(enumerate(texts)), path), path).collect()
    for row in found:
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert len(found) == len(texts)


def test_wavelet_matrix_lookups():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 3000):
        tokens = rng.integers(0, 300, size).astype(np.uint32)
        matrix = WaveletMatrix.of(tokens)
        assert (matrix.tokens() == tokens).all() and (matrix.access(np.arange(size)) == tokens).all()
        for token in (0, 5, 299, 1000):
            assert matrix.count(token) == (tokens == token).sum()
            assert (matrix.occurrences(token) == np.flatnonzero(tokens == token)).all()


@needs_tokenizers
def test_token_files_round_trip(documents):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [(i * 7 % 409, t) for i, t in enumerate(odd_texts())] + [(None, "no id"), (3, "repeated id")]
    manifest = token_files.write_token_files(documents(rows), path, end_id=2, shard_tokens=500)
    found = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    # Texts of one id follow each other in any order.
    read = [(r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    encoded = [(i or -1, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    assert sorted(read) == sorted(encoded)
    assert token_files.read_token_files(token_files.write_token_files(documents([]), path, 2)).count() == 0


def test_languages_of_held_out_documents(documents):
    # Invented sentences of common words.
    words = {"en": "the and of with that this there which would house", "de": "der die und nicht das ist ein mit auch haus",
             "es": "el la de que los una para con casa pero"}
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=rng.randrange(5, 60))), lang)
            for i, lang in enumerate(sorted(words) * 60)]
    model = language.train(documents(rows[:90] + [(900, None, "en"), (901, "the", None)]), per_language=20, landmarks=30)
    odd = [(990, None), (991, ""), (992, "123 !?")]
    found = language.identify_languages(documents(rows[90:] + odd), model).collect()
    right = [r.lang == r.lang_pred for r in found if r.doc_id < 900]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 990} == {"und"}
    assert language.train(documents([])) is None
