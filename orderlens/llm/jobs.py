"""One job per corpus operator: ``job(spark, folder)`` returns a DataFrame.

``folder`` holds the corpus tables as Parquet: ``documents`` (doc_id, text,
lang, source, n_chars), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Texts are not repeated in the
results; lengths, offsets and digests stand for them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (byte_bpe, main_text, packing, personal_data, quality_classifier,
                           quality_rules, secret_scan, sentence_pieces, shard_shuffle, simhash, vector_search)
from orderlens.session import materialize

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _count_kind(kind):
    """How many of the ``strict`` spans are of one kind."""
    return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")


def _sha256(text) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the strict spans, their digest, and all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_spans(docs, personal_data.learn(docs))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [_count_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, _sha256(written("strict")).alias("base_sha256"),
                        written("spans").alias("spans"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page and its length in code points."""
    texts = main_text.main_text(_table(spark, folder, "pages"), main_text.train(spark))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by the co-trained classifiers, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    model = quality_classifier.co_train(docs, _table(spark, folder, "labels"))
    return quality_classifier.score(docs, model).select("row.doc_id", "quality", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in byte-level training sequences.

    A document takes one token per UTF-8 byte and one that ends it.
    """
    docs = _table(spark, folder, "documents")
    return packing.pack_documents(docs.select(
        "doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("length")))


def quality_rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document.

    The ledger is stored once; verdicts and ablation read its bits. If a single
    rule rejects a document, ``n_only_this_rule`` tells how many it alone rejects.
    """
    ledger = materialize(quality_rules.measure(_table(spark, folder, "documents")), name="rule-ledger")
    policy = F.lit(quality_rules.policy_mask("v1"))
    alone = quality_rules.ablation(ledger).filter("policy = 'v1'").select("bit", "n_only_this_rule")
    return ledger.withColumn("bit", F.col("failed_rules").bitwiseAND(policy)).join(alone, "bit", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"),
        "failed_rules", "n_only_this_rule")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product of every vector whose id is divisible by 50."""
    vectors = vector_search.as_integers(_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled uniformly into 16 shards whose row counts differ by one at most."""
    dealt = shard_shuffle.shuffle_into_shards(_table(spark, folder, "documents"), shards=16)
    data = F.coalesce("text", F.lit("")).cast("binary")
    return dealt.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests.

    ``vocabulary`` is the path of a rank file; by default the one for English
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ranks = byte_bpe.read_ranks(spark, path)
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests.

    ``model`` is the path of a sentencepiece model file; by default the one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    pieces = sentence_pieces.read_model(spark, model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    coded = sentence_pieces.decode(sentence_pieces.encode(_table(spark, folder, "documents"), pieces), pieces)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _sha256(F.array_join("ids", ",")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the strict spans, their digest, and all spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    counts = [_count_kind(i).alias(f"n_{kind}")
              for i, kind in enumerate(secret_scan.KINDS) if not secret_scan.PATTERNS[kind].needs]
    return found.select("doc_id", *counts, _sha256(secret_scan.span_list("strict")).alias("base_sha256"),
                        secret_scan.span_list("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its component of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))
