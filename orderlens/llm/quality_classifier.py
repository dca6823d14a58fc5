"""Document quality by co-training two classifiers.

One classifier sees only the text's content (word statistics, symbols,
repetition), the other only its metadata (source, language, length). Both
start from labelled documents. In each round they score every unlabelled
document, and what one is sure about becomes a training label for the other.
Labelled documents kept aside calibrate and combine the two scores.

Null texts, sources and languages are allowed. A document with several labels
counts by their mean. Without labels of both classes nothing can be learned,
and every document is kept with a null quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from orderlens.llm.columns import computed_once
from orderlens.session import materialize

SYMBOLS = b"#*$%&|<>!=~^_{}[]\\"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class CoTrained(NamedTuple):
    content: LogisticRegressionModel
    metadata: LogisticRegressionModel
    combined: LogisticRegressionModel


def content_features(text: str | None) -> list[float]:
    """Statistics of a whole text; all shares are between 0 and 1."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    lines = [line for line in data.split(b"\n") if line]
    return [
        float(np.log1p(len(words))),
        min(4.0, sum(map(len, words)) / n / 5),
        len(set(words)) / n,
        # Clean texts repeat more words the longer they are.
        len(set(words)) / n * float(np.log1p(len(words))) / 5,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(zip(words, words[1:], words[2:]))) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        (size - len(data.translate(None, CAPITALS))) / size,
        min(1.0, (len(data) - len(data.translate(None, SYMBOLS))) / n),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _content(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([content_features(t) for t in texts], dtype=object)


def _views(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep`` and the two feature vectors, ``content`` and ``metadata``."""
    named = docs.select(*keep, array_to_vector(_content(F.col("text"))).alias("content"),
                        F.coalesce("source", F.lit("")).alias("_source"),
                        F.coalesce("lang", F.lit("")).alias("_lang"),
                        F.log1p(F.coalesce(F.greatest("n_chars", F.lit(0)), F.lit(0)).cast("double")).alias("_size"))
    hasher = FeatureHasher(inputCols=["_source", "_lang", "_size"], outputCol="metadata", numFeatures=1024)
    return hasher.transform(named).drop("_source", "_lang", "_size")


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=view, labelCol="label", weightCol="weight", maxIter=20,
                              regParam=1e-3, rawPredictionCol=f"{view}_raw", predictionCol=f"{view}_class",
                              probabilityCol=f"{view}_p").fit(rows.select(view, "label", "weight"))


def _chance(view: str) -> Column:
    return vector_to_array(f"{view}_p")[1]


def _logits(rows: DataFrame, content: LogisticRegressionModel, metadata: LogisticRegressionModel) -> DataFrame:
    """``rows`` with ``logits``, both views' scores side by side."""
    scored = metadata.transform(content.transform(rows))
    logit = lambda view: F.least(F.greatest(vector_to_array(f"{view}_raw")[1], F.lit(-15.0)), F.lit(15.0))
    extra = [f"{view}_{x}" for view in ("content", "metadata") for x in ("raw", "class", "p")]
    return scored.withColumn("logits", array_to_vector(F.array(logit("content"), logit("metadata")))).drop(*extra)


def co_train(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None, rounds: int = 2,
             sure: float = 0.97, max_labelled: int = 20_000) -> CoTrained | None:
    """Train on ``docs`` and ``labels`` (doc_id, quality 0 or 1).

    Labelled texts come from ``labelled_docs`` (default: ``docs``), which helps
    where ``docs`` have already lost their worst. At most ``max_labelled``
    labels are used, chosen by a hash of the id; a fifth of them is kept aside
    for calibration. All other documents take part in the exchange.
    """
    truth = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg((F.avg("quality") >= 0.5).cast("double").alias("label")))
    # At most max_labelled short rows, so small enough to send to every task.
    chosen = F.broadcast(materialize(truth.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled),
                                     name="quality-labels"))
    source = (docs if labelled_docs is None else labelled_docs).select("doc_id", "text", "source", "lang", "n_chars")
    known = materialize(_views(source.join(chosen, "doc_id"), [F.col("doc_id"), F.col("label")])
                        .withColumn("weight", F.lit(1.0)), name="quality-labelled")
    aside = F.pmod(F.hash("doc_id", F.lit("aside")), F.lit(5)) == 0
    learn, held = known.filter(~aside), known.filter(aside)
    classes = [part.agg(F.min("label"), F.max("label")).first() for part in (learn, held)]
    if any(tuple(c) != (0.0, 1.0) for c in classes):
        return None
    unlabelled = docs.select("doc_id", "text", "source", "lang", "n_chars").join(chosen, "doc_id", "left_anti")
    pool = materialize(_views(unlabelled, []), name="quality-pool")
    content, metadata = _fit(learn, "content"), _fit(learn, "metadata")
    n_learn = learn.count()
    for _ in range(rounds):
        taught = []
        for teacher, view, pupil in ((content, "content", "metadata"), (metadata, "metadata", "content")):
            chance = _chance(view)
            lessons = (teacher.transform(pool).filter((chance >= sure) | (chance <= 1 - sure))
                       .select("content", "metadata", (chance >= 0.5).cast("double").alias("label")))
            n = lessons.count()
            # Together the lessons weigh no more than the true labels.
            weighed = lessons.withColumn("weight", F.lit(min(1.0, n_learn / max(1, n))))
            taught.append(_fit(learn.select("content", "metadata", "label", "weight").union(weighed), pupil)
                          if n else None)
        metadata, content = taught[0] or metadata, taught[1] or content
    return CoTrained(content, metadata, _fit(_logits(held, content, metadata), "logits"))


def score(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """``row`` (a document's columns), its ``quality`` between 0 and 1, and ``kept``."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    if model is None:
        return docs.select(row, F.lit(None).cast("double").alias("quality"), F.lit(True).alias("kept"))
    scored = model.combined.transform(_logits(_views(docs, [row]), model.content, model.metadata))
    quality = _chance("logits")
    return computed_once(scored, ["row"], [quality.alias("quality"), (quality >= 0.5).alias("kept")])
