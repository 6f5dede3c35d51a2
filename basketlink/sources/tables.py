"""Readers for the order, receipt and dimension tables.

Tables are Parquet datasets named after the table inside one source folder, or
tables of the session catalog. Every reader conforms the scan to the declared
schema (``basketlink.schema``), so a missing required column fails at once and
later steps see stable types. Reads stay lazy: filters and projections applied
later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlink.schema import conform


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` inside the source folder ``source``."""
    return os.path.join(source, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan table ``name`` from a folder (``<source>/<name>.parquet``) or, when
    ``source`` is ``catalog:<database>``, from the session catalog; then conform it."""
    if source.startswith("catalog:"):
        database = source.split(":", 1)[1]
        raw = spark.table(f"{database}.{name}" if database else name)
    else:
        raw = spark.read.parquet(table_path(source, name))
    return conform(raw, name)


def read_order_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "order_lines")


def read_pos_lines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "pos_lines")


def read_stores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "stores")


def read_products(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "products")


def read_audited_matches(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "audited_matches")


def read_reviewed_candidates(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "reviewed_candidates")


def read_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Every manual verdict on an order and a receipt: ``order_id``, ``txn_id``, ``is_match``, ``given_at``."""
    audits = read_audited_matches(spark, source).where("txn_id is not null").withColumnRenamed("audited_at", "given_at")
    reviews = read_reviewed_candidates(spark, source).withColumnRenamed("reviewed_at", "given_at")
    columns = ["order_id", "txn_id", "is_match", "given_at"]
    return audits.select(*columns).unionByName(reviews.select(*columns))


@dataclass(frozen=True)
class Tables:
    """The four inputs of the matching, as lazy DataFrames."""

    order_lines: DataFrame
    pos_lines: DataFrame
    stores: DataFrame
    products: DataFrame


def load_tables(spark: SparkSession, source: str) -> Tables:
    return Tables(
        order_lines=read_order_lines(spark, source),
        pos_lines=read_pos_lines(spark, source),
        stores=read_stores(spark, source),
        products=read_products(spark, source),
    )
