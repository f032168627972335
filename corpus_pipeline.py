"""From raw documents to padded training batches, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before
kept. Its result is written to the shared work folder and read back, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import exact_dedup, ngram_join, packing, quality, secret_scan
from clickmart.llm.jobs import tokenizer_path
from clickmart.llm.storage import read_text_table, tables_dropped_afterwards
from clickmart.sources import fresh_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones finds poor."""
    return quality.keep_good(docs, quality.train(docs, read_text_table(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of very similar texts."""
    return ngram_join.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document goes."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every token of the remaining documents in a training batch."""
    return packing.pack(packing.token_lengths(docs, tokenizer_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's result is stored as ``<output_dir>/<stage name>``, by default in
    a new folder of the shared work folder. The batches returned give places in
    the texts that the secret scan left there. Tables that a stage needed only in
    between are deleted once its result is stored.

    NULL texts count as empty. Documents that are empty are packed into no batch,
    and an empty table gives no batches.
    """
    folder = (output_dir or fresh_output_dir(spark, "corpus-pipeline")).rstrip("/")
    docs = read_text_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with tables_dropped_afterwards(spark):
            kept = stage(spark, docs, data_dir)
            kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{name}")
    return docs
