"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode documents.

Each stage takes the session, what its predecessor kept of the table ``documents``, and the data
folder; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargecast.llm.benchmark_leaks import find_benchmark_leaks
from chargecast.llm.graph import stored
from chargecast.llm.near_duplicates import near_duplicates
from chargecast.llm.piece_lattice import encode_pieces
from chargecast.llm.queries import PIECE_MODEL, toxicity_training_rows
from chargecast.llm.repeated_passages import remove_repeated_passages
from chargecast.llm.toxicity import score_toxicity

# Documents are near-duplicates from this overlap of their shingles on, in percent.
NEAR_PERCENT = 80


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return _without(docs, score_toxicity(docs, toxicity_training_rows(spark, sf_dir)).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Of rows with the same doc_id one stays. Rows without an id stay, but for repeated texts.
    """
    kept = _without(docs, near_duplicates(docs, min_percent=NEAR_PERCENT).where("NOT kept"))
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return kept.withColumn("_own", own).dropDuplicates(["doc_id", "_own"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words and more that occur elsewhere; documents stay, with what is left."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    cut = remove_repeated_passages(docs, carry=others)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept_text")} | {n: F.col(f"carried.`{n}`") for n in others}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[columns[name].alias(name) for name in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, find_benchmark_leaks(docs, benchmark).where("leaked"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as pieces, with the next best segmentations."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
