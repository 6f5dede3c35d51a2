"""The corpus operators as table-level jobs: functions of a session and a source folder.

The folder holds ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
Jobs that need a tokenizer read it from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlink.llm import (
    bpe, hard_negatives, language, licenses, line_dedup, mixing, near_duplicates, quality, sentence_pieces,
    spelling, token_files, topk, warc,
)
from basketlink.sources.tables import table_path


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to web archives, read them back and list their records."""
    archives = warc.write_archives(warc.captures(_table(spark, source, "pages")))
    return warc.payload_index(warc.read_archives(archives))


def judge_quality(spark: SparkSession, source: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    judged = quality.judge_documents(_table(spark, source, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lost_words",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_components(_table(spark, source, "documents"), shingle_words=3, percent=90)


def mix_sources_evenly(spark: SparkSession, source: str) -> DataFrame:
    """The corpus with every source at the same share, shuffled."""
    return mixing.mix_sources(_table(spark, source, "documents"))


def _in_steps(vectors: DataFrame) -> DataFrame:
    """Sound vectors with ``weights``, their components in whole 1/256 steps."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("int"))
    usable = vectors.where("vec_id is not null and embedding is not null").where(F.coalesce(sound, F.lit(False)))
    return usable.withColumn("weights", weights).withColumnRenamed("vec_id", "id")


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, in 1/256 steps."""
    rows = _in_steps(_table(spark, source, "embeddings")).select("id", "weights")
    found = topk.top_k(rows, rows.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Learn languages from two thirds of the labelled documents and predict them for all."""
    docs = _table(spark, source, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def drop_shared_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines found in three documents or more, all but one copy."""
    kept = line_dedup.drop_shared_lines(_table(spark, source, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def encode_and_decode(spark: SparkSession, source: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text decoded from them."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_documents(_table(spark, source, "documents").select("doc_id", "text"), ranks)
    decoded = bpe.decode_documents(encoded.drop("text"), ranks)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_and_read_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Write the corpus as token files and list its documents as the files hold them."""
    docs = _table(spark, source, "documents")
    manifest = token_files.write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def scan_licenses(spark: SparkSession, source: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, source, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def encode_and_decode_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Piece counts and digests of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_documents(_table(spark, source, "documents").select("doc_id", "text"), model)
    listed = F.concat_ws(",", F.col("pieces.ids").cast("array<string>"))
    return encoded.select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def hard_negatives_of_each_hundredth(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth of the labelled ``vectors``, in 1/256 steps."""
    return hard_negatives.mine_hard_negatives(_in_steps(vectors), F.col("id") % 100 == 0)


def spelling_variants_of_documents(docs: DataFrame) -> DataFrame:
    """Spelling variants among all words of the documents' texts."""
    return spelling.spelling_variants(spelling.word_counts(docs))
