"""Jobs that run each operator with its production settings on a full table from a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.llm.html_text import main_text
from voltsift.llm.inner_products import quantize, top_inner_products
from voltsift.llm.mixing import assign_cyclic_weights, plan_mixture
from voltsift.llm.nearest import nearest_neighbours
from voltsift.llm.packing import pack_by_retrieval
from voltsift.llm.quality import fit_quality
from voltsift.llm.sharding import assign_shards, text_bytes
from voltsift.llm.simhash import find_near_duplicate_groups
from voltsift.llm.token_files import read_token_files, write_token_files
from voltsift.llm.tokens import ID_TYPE, Encoder
from voltsift.llm.toxicity import fit_toxicity
from voltsift.sources.inputs import InputFolder
from voltsift.sources.tables import OutputFolder


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(InputFolder(spark, folder).location(table))


def held_out() -> Column:
    """Flag documents in the 20% holdout set, whose labels are excluded from training and reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "labels").filter(~held_out())


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "retrieved_by",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents with their BM25 neighbours into 1024-token sequences, returning one row per piece."""
    return checksum_pieces(
        pack_by_retrieval(read_input(spark, data_dir, "documents"), Encoder())
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 inner products for each quantised embedding whose id is divisible by 50."""
    quantized = read_input(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"))
    )
    return top_inner_products(quantized, quantized.filter("vec_id % 50 = 0"), k=5)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard of at most 16 MiB of text."""
    sharded = assign_shards(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return sharded.withColumn("n_bytes", text_bytes()).drop("text")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and score every document's text."""
    documents = read_input(spark, data_dir, "documents")
    return _predict_labels(
        documents,
        fit_toxicity(documents, read_training_labels(spark, data_dir)).score(),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3 and report the number of words sampled from each document."""
    documents = read_input(spark, data_dir, "documents")
    sampled_counts = plan_mixture(documents, assign_cyclic_weights(documents)).taken()
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_input(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def export_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids as Arrow stream files under ``tokens``, then read them back and summarise each document."""
    folder = OutputFolder(spark, output_dir).location("tokens")
    write_token_files(read_input(spark, data_dir, "documents"), folder, Encoder())
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
    return read_token_files(spark, folder).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train text and metadata classifiers on the training labels and score every document."""
    documents = read_input(spark, data_dir, "documents")
    return _predict_labels(
        documents,
        fit_quality(documents, read_training_labels(spark, data_dir)).score(documents),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles = read_input(spark, data_dir, "pages").select(
        "page_id", "url", main_text().alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def _predict_labels(documents: DataFrame, score: Column) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
