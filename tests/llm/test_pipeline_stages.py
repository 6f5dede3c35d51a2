"""The pipeline's stages: each keeps callers' columns, and all of them run one after another."""

import os

import pytest
from pyspark.sql import functions as F
from basketlink.llm import licenses, line_dedup, mixing, near_duplicates, quality
from basketlink.sources.sinks import new_output_path

PROSE = "\n".join(f"Part {i} tells number {i * i} about item {i + 70}." for i in range(12))

# Names that the operators use for their own results or while they work.
CLASHING = (
    "kept", "n_words", "clean_text", "n_lines", "kept_text", "others", "found", "rate", "size", "part", "parts", "count",
    "copy", "drawn", "rated_source", "_part", "_count", "_copy", "_drawn", "_source", "_rate", "_id", "_lost", "_kept",
    "_judged", "_text", "_key", "a.b", "component_id", "node", "key",
)


@pytest.mark.parametrize("stage", [
    quality.clean_documents, line_dedup.dedup_lines, near_duplicates.drop_near_duplicates, mixing.mix_sources,
])
def test_stages_leave_other_columns_alone(documents, stage):
    docs = documents([(1, PROSE, "en", "web"), (2, PROSE.replace("tells", "gives"), "en", "web"), (3, PROSE.upper(), None, None)])
    docs = docs.select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in CLASHING])
    result = stage(docs)
    assert result.columns == docs.columns
    rows = result.collect()
    assert rows
    for row in rows:
        assert all(row[c] == f"{c} of {row.doc_id}" for c in CLASHING)
        assert row.source == ("web" if row.doc_id < 3 else None)


def test_near_duplicate_search_leaves_no_tables_behind(spark, documents):
    docs = documents([(1, PROSE), (2, PROSE), (3, PROSE.replace("tells", "gives"))])
    folder = os.path.dirname(new_output_path(spark, "any"))
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [1, 3]
    left = set(os.listdir(folder)) - before
    assert [name.rpartition("-")[0] for name in left] == ["surplus-documents"]


def test_license_scan_leaves_other_columns_alone(documents):
    docs = documents([(1, "MIT License")]).withColumns({"_text": F.lit(1), "_found": F.lit(2), "found": F.lit(3)})
    row = licenses.scan_licenses(docs).first()
    assert (row["_text"], row["_found"], row["found"], row.text, row.n_base) == (1, 2, 3, "MIT License", 1)
