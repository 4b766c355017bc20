"""From raw documents to training pieces: each stage filters or rewrites what the one before it kept.

``STAGES`` lists the stages in order. Each takes the session, the documents so far and the folder of the
tables, and returns documents with the same columns; the last returns sampled piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.llm.language_id import keep_identified
from sightline.llm.line_dedup import remove_repeated_lines
from sightline.llm.near_duplicates import keep_first
from sightline.llm.phrase_index import remove_contaminated
from sightline.llm.piece_sampling import read_model, sample_pieces
from sightline.llm.tables import stored
from sightline.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose language cannot be told."""
    return keep_identified(docs, docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that earlier lines hold; copies of one document stay recognisable for the next stage."""
    return remove_repeated_lines(docs, leave_copies=True).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return keep_first(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    return remove_contaminated(docs, load(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample a segmentation of every text into vocabulary pieces."""
    return sample_pieces(docs, read_model())


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written and read again."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
