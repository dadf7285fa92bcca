"""Corpus queries: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path
from .benchmark_leaks import find_benchmark_leaks
from .embedding_duplicates import embedding_duplicates
from .main_text import extract_main_text
from .middle_spans import move_middles, restored_text
from .near_duplicates import near_duplicates
from .piece_lattice import encode_pieces
from .repeated_passages import remove_repeated_passages
from .sharding import write_shards
from .token_counts import count_tokens
from .toxicity import labelled_sample, score_toxicity
from .url_rules import judge_urls

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = [f"shard-{n:03d}" for n in range(64)]
# About how many bytes of input go to one file of a shard.
SHARD_FILE_BYTES = 256 << 20

# Host, path and verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in repeated windows of 35 words, and a digest of the rest."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one document of each group to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the labelled texts that a toxicity model may learn from: four fifths, by the checksum of doc_id."""
    labels = _table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    return labelled_sample(_table(spark, data_dir, "documents"), labels)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; held_out marks those whose labels the model never learns from."""
    scored = score_toxicity(_table(spark, data_dir, "documents"), toxicity_training_rows(spark, data_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 4,096 tokens."""
    return count_tokens(_table(spark, data_dir, "documents"), _tokenizer(PIECE_MODEL))


def files_per_shard(docs: DataFrame, shards: int, file_bytes: int = SHARD_FILE_BYTES) -> int:
    """Files for each shard of a stored table, so that more input means more writing tasks, not longer ones."""
    files = docs.select("_metadata.file_path", "_metadata.file_size").distinct()
    return max(1, ceil((files.agg(F.sum("file_size")).first()[0] or 0) / (shards * file_bytes)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards, and return where each one is, as read from the shards."""
    path = fresh_path(spark, "llm", "shards")
    docs = _table(spark, data_dir, "documents")
    write_shards(docs, path, SHARDS, files_per_shard(docs, len(SHARDS)))
    return spark.read.parquet(path).select("doc_id", "slot", "shard", F.octet_length("text").alias("n_bytes"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that each document contains."""
    return find_benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return embedding_duplicates(_table(spark, data_dir, "embeddings"))


def nbest_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best segmentations of every document, and whether decoding restores the text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, _tokenizer(PIECE_MODEL), verify=True).select(
        "doc_id", F.size("ids").alias("n_pieces"), "score", F.get("alternatives", F.lit(0))["score"].alias("second_score"),
        F.xxhash64("ids").alias("ids_hash"), "restored", "ids", "alternatives")


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's middle was moved, with digests of the new text and of the one restored from it."""
    moved = move_middles(_table(spark, data_dir, "documents"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[
        F.sha2(F.encode(text, "UTF-8"), 256).alias(name) for name, text in (
            ("output_sha256", F.col("output")), ("restored_sha256", restored_text(F.col("output"), F.col("form"))))])
