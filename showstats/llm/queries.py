"""Ready-to-run corpus jobs over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showstats.llm import (
    class_model,
    embedding_dedup,
    long_repeats,
    minhash_dedup,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    source_divergence,
    toxicity,
    url_filter,
    whitening,
)

URL_RULES = [
    url_filter.Rule("net/", allow=False),
    url_filter.Rule("example.net/en/", allow=True),
    url_filter.Rule("example.com/de/", allow=False),
    url_filter.Rule("org/fr/", allow=True),
]
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer of packed sequences, in the folder that TOKENIZER_DIR names on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by host and path rules, or by its URL's likeness to ruled ones."""
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take of every document so that sources reach their target weights."""
    return mixing.mix_documents(_table(spark, folder, "documents")).drop("source")


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    documents = _table(spark, folder, "documents")
    return quality_classifier.score(documents, quality_classifier.fit(documents, _table(spark, folder, "labels")))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether rules and corpus likeness keep it."""
    documents = _table(spark, folder, "documents")
    return quality_rules.judge(documents, quality_rules.fit(documents, _table(spark, folder, "labels")))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", packing.ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the class model."""
    return class_model.score(_table(spark, folder, "documents"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one that each keeps."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, disguised words included."""
    documents = _table(spark, folder, "documents")
    return toxicity.score(documents, toxicity.fit(documents, _table(spark, folder, "labels")))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document holds already, with their place in the text."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "start", F.col("end"), "words", "first_doc_id"
    )


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source departs from the others of its language, and by which terms."""
    return source_divergence.departures(_table(spark, folder, "documents"))


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the four strongest components of all, in standard deviations."""
    embeddings = _table(spark, folder, "embeddings")
    return whitening.whiten(embeddings, whitening.fit(embeddings))


def remove_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when long strings that occur more than once are removed, and a digest of what stays."""
    found = long_repeats.long_repeats(_table(spark, folder, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
