"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.llm.chat import digest_formatted, format_conversations
from incidentlake.llm.html_text import extract_pages
from incidentlake.llm.line_dedup import drop_repeated_lines
from incidentlake.llm.lm_score import lm_scores
from incidentlake.llm.mixing import mix_plan
from incidentlake.llm.near_duplicates import near_duplicates
from incidentlake.llm.neighbour_graph import nearest_neighbours
from incidentlake.llm.packing import pack
from incidentlake.llm.periodic_runs import periodic_runs
from incidentlake.llm.phrases import collocations
from incidentlake.llm.quality import quality_rules
from incidentlake.llm.toxicity import REJECT_AT, fit_toxicity
from incidentlake.llm.vectors import vector_duplicates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """A quarter of all ids, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: score from 0 to 1, and whether it reaches the rejection limit."""
    documents = _table(spark, folder, "documents")
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out()))
    return (
        documents.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff scores of all documents against the rest of the corpus."""
    return lm_scores(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of all documents: sets of four-word shingles, similarity 0.8 or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents after widely shared lines are dropped: line counts and a digest of the kept text."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighing 1, 2 and 3 in turn, takes from each document."""
    return mix_plan(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    return quality_rules(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_pages(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all embeddings with equal labels and a cosine of 0.98 or more."""
    return vector_duplicates(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens.

    ``tokenizer_dir`` holds the tokenizer files; the environment variable
    TOKENIZER_DIR is its default.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(_table(spark, folder, "documents"), tokenizer)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of conversations as read back from their formatted text."""
    return digest_formatted(format_conversations(conversations))


def periodic_passages(documents: DataFrame) -> DataFrame:
    """Periodic runs of documents: their number, the strongest one, and digests of all and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(documents).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.expr("strongest.length * 1000 DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best in each language."""
    return collocations(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "id % 20 = 0")
