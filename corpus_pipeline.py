"""From raw documents to token ids, in five stages.

Each stage takes all documents that the one before kept.  A run writes every
stage's documents to the shared folder and starts the next from these files, so
a lost executor costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm import byte_bpe, decontaminate, line_quality, near_duplicates, secret_scan
from tidepool.llm.tables import cut, table


def with_text(rows: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The documents in the column ``row``, with the column ``text`` as their text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(name, F.col("row")[name]).alias(name) for name in columns])


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, and documents that are too short, repetitive or mostly bad lines."""
    judged = line_quality.judge(docs.select(F.struct("*").alias("row"), "text"))
    # Exploding the verdict keeps the filter above the measures, which are then computed once.
    kept = judged.select("row", "cleaned", F.explode(F.array("kept")).alias("kept")).where("kept")
    return with_text(kept, docs.columns, "cleaned")


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once.

    A document without an id goes if another one has its text.
    """
    classes = near_duplicates.text_classes(docs.select("doc_id", "text"))
    copies = classes.where("not leads or doc_id is null and class_id is not null")
    copies = copies.select(F.col("doc_id").alias("copy"), F.col("digest").alias("copied")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.md5(F.col("text").cast("binary")).alias("same"))
    rows = rows.join(copies, F.col("id").eqNullSafe(F.col("copy")) & (F.col("same") == F.col("copied")), "left_anti")
    again = F.row_number().over(Window.partitionBy("id", "same").orderBy("same"))
    return rows.withColumn("again", again).where("again = 1").select("row.*")


def unseen_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontaminate.item_matches("text", table(spark, folder, "benchmark"))
    return docs.where(F.coalesce(F.size(found), F.lit(0)) <= 0)


def safe_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank out secrets."""
    found = secret_scan.secret_findings("text", "source", secret_scan.trained_forest(docs), spark)
    marked = docs.select(F.struct("*").alias("row"), "text", found.alias("found"))
    return with_text(marked.withColumn("safe", secret_scan.redact("text", "found")), docs.columns, "safe")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    encode, decode = byte_bpe.coders(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encoded = docs.select("doc_id", "text", encode("text").alias("ids"))
    same = decode("ids") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("decodes"))


STAGES = [
    ("quality rules", good_text),
    ("near-duplicates", distinct_text),
    ("benchmark decontamination", unseen_text),
    ("secret scan", safe_text),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, folder), "documents")
    return docs
