"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the ``labels`` table
used to train the classifiers. All stages except the last return input rows unmodified and preserve all columns. Edge
cases are handled as documented by each stage's operator, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltsift.llm.jobs import checksum_pieces, read_input, read_training_labels
from voltsift.llm.mixing import assign_cyclic_weights, mix_documents
from voltsift.llm.packing import pack_by_retrieval
from voltsift.llm.quality import fit_quality
from voltsift.llm.simhash import drop_near_duplicates
from voltsift.llm.tokens import Encoder
from voltsift.llm.toxicity import fit_toxicity
from voltsift.sources.tables import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score above 0.5. Keep all documents if there are no training labels."""
    return docs.filter(
        fit_toxicity(docs, read_training_labels(spark, sf_dir)).score() <= 0.5
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Keep all documents if there are no training labels."""
    return docs.filter(
        fit_quality(docs, read_training_labels(spark, sf_dir)).score(docs) >= 0.5
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so per-source word counts approximate the cyclic weights 1, 2, 3."""
    return mix_documents(docs, assign_cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, one row per piece. ``copy`` indexes the copies created by mixing."""
    return checksum_pieces(pack_by_retrieval(docs, Encoder()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back for the next stage."""
    output = OutputFolder(spark, output_dir)
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
