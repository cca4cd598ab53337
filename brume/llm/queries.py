"""The corpus operators as queries over a data folder, with production settings."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.llm.decontamination import find_contamination
from brume.llm.fill_in_middle import fill_in_middle, restored_text
from brume.llm.fingerprints import fingerprint_documents
from brume.llm.language_id import fit_languages, identify_language
from brume.llm.near_duplicates import near_duplicate_groups
from brume.llm.packing import pack_documents
from brume.llm.quality import fit_quality, score_quality
from brume.llm.repeated_passages import remove_repeated_passages
from brume.llm.scratch import new_folder
from brume.llm.sharding import write_shards
from brume.llm.token_files import read_token_files, write_token_files
from brume.llm.toxicity import fit_toxicity, score_toxicity

SHARD_BYTES = 32 << 20


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and read every one back."""
    path = new_folder(spark, "token-files")
    write_token_files(corpus_table(spark, data_dir, "documents"), tokenizer_file(), path)
    return read_token_files(spark, path).drop("ids")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and compare each with an edited copy and its successor."""
    return fingerprint_documents(corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document what an earlier one has said in 50 bytes or more."""
    return remove_repeated_passages(corpus_table(spark, data_dir, "documents").select("doc_id", "text")).drop("kept_text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain items of the benchmark."""
    return find_contamination(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences that mix sources evenly."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), tokenizer_file()).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of the ids is held out from fitting."""
    documents, labels = (corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; a quarter of the ids is held out from fitting."""
    documents, labels = (corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    machine = fit_quality(documents, labels.where(~held_out), metadata=["n_chars"])
    return score_quality(documents, machine, metadata=["n_chars"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(corpus_table(spark, data_dir, "documents"), shingle_size=3, percent=85)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into shards of bounded size and list what each shard holds."""
    path = new_folder(spark, "shards")
    write_shards(corpus_table(spark, data_dir, "documents"), path, SHARD_BYTES)
    schema = "doc_id long, n_bytes long, shard string"
    return spark.read.schema(schema).parquet(path).select("doc_id", "shard", "n_bytes")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a third of the ids is held out from learning."""
    documents = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predicted = identify_language(documents, fit_languages(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for filling in their middle, and restore every one."""
    arranged = fill_in_middle(corpus_table(spark, data_dir, "documents"))
    return arranged.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"),
    )
