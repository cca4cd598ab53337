"""Turns a documents table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data folder), works on all documents that the stages before
it kept, and returns a table of documents; the last returns packed pieces. ``run`` writes
every stage's result as Parquet below the shared checkpoint folder before the next reads it.

In every stage a null text counts as an empty one. Repeated rows stay or go together, further
columns pass through unchanged whatever their names, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.llm.decontamination import find_contamination
from brume.llm.near_duplicates import near_duplicate_groups
from brume.llm.packing import pack_documents
from brume.llm.quality import fit_quality, score_quality
from brume.llm.queries import corpus_table, tokenizer_file
from brume.llm.repeated_passages import remove_repeated_passages
from brume.llm.scratch import save_worker_memory, stored

MIN_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk, such as empty ones if labels say so.

    As the first stage it also sets the session to save memory in Python workers, for all stages after it."""
    save_worker_memory(spark)
    machine = fit_quality(docs, corpus_table(spark, data_dir, "labels"), metadata=["n_chars"])
    rows = docs.select("doc_id", "text", "n_chars", F.struct("*").alias("row"))
    scored = score_quality(rows, machine, metadata=["n_chars"], keep=True)
    return scored.where(F.col("quality_score") >= MIN_QUALITY).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and all without words or id."""
    groups = near_duplicate_groups(docs)
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents left without text go, those that had none stay."""
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"), F.lit(0).alias("_")).alias("rest")
    cut = remove_repeated_passages(docs.select("doc_id", "text", rest))
    text = F.col("kept_text")
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    columns = [(changed[c] if c in changed else F.col("rest").getField(c)).alias(c) for c in docs.columns]
    return cut.where((F.length(text) > 0) | (F.col("n_removed") == 0)).select(*columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; documents without id stay."""
    leaks = find_contamination(docs, corpus_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
