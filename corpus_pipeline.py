"""From raw documents to token ids for training, in five stages.

Each stage works on all documents that the one before kept.  What a stage
returns is written as Parquet and read again, so a lost executor costs part of
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import balanced_mix, byte_bpe, line_quality, ngram_join, secret_scan
from tabulary.llm.storage import discard, materialize

#: Weights of the sources in code point order, repeated as needed.
SOURCE_WEIGHTS = (3, 1, 2)


def _recounted(documents: DataFrame) -> DataFrame:
    """The documents with n_chars as long as their text now is."""
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor and depleted documents, and boilerplate lines from the others."""
    return _recounted(line_quality.apply_quality_rules(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word n-grams, similarity 0.8)."""
    return ngram_join.one_of_each(docs, words=5, percent=80)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return _recounted(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words."""
    return balanced_mix.mixed(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix: (doc_id, ids)."""
    return byte_bpe.encode_documents(docs, byte_bpe.load_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    written = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(*written)
        written = [docs]
    return docs
