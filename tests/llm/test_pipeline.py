"""The pipeline on made-up documents with unusual columns and ids."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Columns named as the stages name their own.
HELPERS = ["_cleaned", "_found", "_safe", "_same", "_again", "row", "cleaned", "kept", "found", "safe", "same", "again", "id", "copy", "copied"]
TEXT = " ".join(f"word{i} stands {i % 5}" for i in range(150)) + "."
OTHER = " ".join(f"another{i} thing {i % 7}" for i in range(150)) + "."


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_columns_named_like_helpers_pass_through_every_stage(spark, small):
    docs = spark.createDataFrame([(1, TEXT, 0), (2, OTHER, 0)], "doc_id long, text string, n_chars long")
    docs = docs.select("*", F.lit("src").alias("source"), *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in HELPERS])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.columns == docs.columns, name
        rows = {row.doc_id: row for row in out.collect()}
        assert set(rows) == {1, 2}, name
        assert all(row[helper] == f"{helper} {doc_id}" for doc_id, row in rows.items() for helper in HELPERS), name
        assert all(row.text in (TEXT, OTHER) and (row.n_chars in (0, len(row.text))) for row in rows.values()), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, small).count() == 2


def test_a_text_with_and_without_an_id_is_kept_once(spark):
    rows = [(None, TEXT), (7, TEXT), (None, TEXT), (None, OTHER), (None, OTHER), (None, None), (3, "short")]
    kept = corpus_pipeline.distinct_text(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, TEXT), (None, OTHER), (None, None), (3, "short")], key=str)
