"""Builds packed training sequences from a table of documents, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame: the documents it
keeps, in their own columns, or, from the last stage, the packed pieces. ``run``
writes each stage's result to the session's shared folder before the next one
reads it. The environment variable TOKENIZER_DIR names the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.llm.jobs import held_out
from incidentlake.llm.line_dedup import drop_repeated_lines
from incidentlake.llm.mixing import mixed
from incidentlake.llm.near_duplicates import near_duplicates
from incidentlake.llm.packing import pack
from incidentlake.llm.storage import stored
from incidentlake.llm.toxicity import REJECT_AT, fit_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the rejection limit."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return docs.where(model.score(F.col("text")) < REJECT_AT)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many of them share; ``n_chars`` follows the text."""
    lines = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
        lines = lines.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return lines.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; documents without an id stay."""
    kept = near_duplicates(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Document pieces with their places in sequences of 1,024 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
