"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes (spark, docs, folder) and returns
the documents it keeps, written as Parquet and read again by the next; the
last returns the packing plan instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import packing, personal_data, quality_classifier, quality_rules, simhash
from orderlens.session import materialize


def drop_rule_failures(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    ledger = quality_rules.measure(docs.select(row, "text"), keep=("row",))
    return ledger.filter(quality_rules.passes("v1")).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the co-trained quality classifier keeps."""
    # The rules have removed most bad examples, so the classifier learns from the raw documents' labels.
    model = quality_classifier.co_train(docs, spark.read.parquet(f"{folder}/labels.parquet"),
                                        spark.read.parquet(f"{folder}/documents.parquet"))
    return quality_classifier.score(docs, model).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` brought up to date."""
    masked = personal_data.redact(docs, personal_data.learn(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in byte-level training sequences."""
    return packing.pack_documents(docs.select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("length")))


STAGES = [
    ("quality rules", drop_rule_failures),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name=name.replace(" ", "-"))
    return docs
