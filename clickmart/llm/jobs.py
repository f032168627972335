"""Corpus jobs over the tables of a data folder.

Each takes (spark, data_dir) and applies one operator, with the parameters
used in production, to the whole table. Tokenizer files come from the folder
that TOKENIZER_DIR names unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    exact_dedup,
    manifest,
    neighbours,
    ngram_join,
    packing,
    prefix_trie,
    quality,
    rank_codec,
    secret_scan,
    token_files,
    url_rules,
)
from clickmart.llm.storage import read_text_table

END_ID = 2
# Host, path and verdict of the rules that pages are judged by.
PAGE_RULES_SQL = """
SELECT * FROM VALUES
    ('com', '/', 'allow'),
    ('example.com', '/en/', 'block'),
    ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'),
    ('net', '/fr/', 'block')
AS rules (host, path, verdict)
"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents_as_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids as binary files and report what reading them back gives."""
    files = token_files.write_token_files(
        read_text_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir), END_ID
    )
    return token_files.read_token_files(files)


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_groups(read_text_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's sequences in padded training batches."""
    rank_file = tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return packing.pack(packing.token_lengths(read_text_table(spark, data_dir, "documents"), rank_file))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets, counted per basic kind and listed as kind:start:end."""
    found = secret_scan.find_secrets(read_text_table(spark, data_dir, "documents"))
    basic = [rule.kind for rule in secret_scan.BASE_RULES]

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, basic),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from a model trained on the labelled part."""
    docs = read_text_table(spark, data_dir, "documents")
    model = quality.train(docs, read_text_table(spark, data_dir, "labels"))
    return quality.score(docs, model).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    return neighbours.nearest(read_text_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of texts that share most of their five-word sequences."""
    return ngram_join.ngram_classes(read_text_table(spark, data_dir, "documents"))


def rank_encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids in a multilingual vocabulary, and of the text they decode to."""
    rank_file = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = rank_codec.encode_texts(read_text_table(spark, data_dir, "documents"), rank_file)
    return rank_codec.decode_ids(encoded, rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url with the rule that decides whether to keep it."""
    return url_rules.judge_urls(read_text_table(spark, data_dir, "pages"), spark.sql(PAGE_RULES_SQL))


def checked_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, and whether it tells which texts have lost their line breaks since.

    The loss is simulated in every document whose id has an even CRC-32.
    """
    docs = read_text_table(spark, data_dir, "documents")
    damaged = F.when(F.crc32(docs["doc_id"].cast("string")) % 2 == 0, F.replace(docs["text"], F.lit("\n"), F.lit("")))
    return (
        manifest.dataset_manifest(docs, checked=F.coalesce(damaged, docs["text"]))
        .withColumn("folded_root", manifest.folded(F.col("found"), F.col("path")))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            manifest.path_hash(F.col("path")).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with digests of those that end there."""
    nodes, members = prefix_trie.prefix_trie(turns, conversations)
    several = nodes.where("n_ends > 1").select("end_id")
    digests = prefix_trie.id_list_digests(members.join(several, "end_id"))
    lone = F.sha2(F.coalesce(F.col("end_id").cast("string"), F.lit("")), 256)
    listed = nodes.where("n_ends > 1").join(digests, "end_id")
    return nodes.where("n_ends < 2").withColumn("digest", lone).unionByName(listed).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.col("digest").alias("ends_sha256"),
    )
