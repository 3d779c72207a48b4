"""A toxicity classifier on character n-grams.

The features of a text are its distinct n-grams, hashed.  Each is scaled by its
naive Bayes log-count ratio, the log of how much likelier toxic texts are to
hold it, and a logistic regression is fitted on the scaled features.  Fitting
uses a bounded sample of labelled texts; scoring covers every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from strata.llm.arrays import text_slices
from strata.session import fresh_folder
from strata.sources.tables import read_table

SIZES = (4, 5, 6)
BUCKETS = 1 << 20
#: Labelled texts that a classifier is fitted on at most.
TRAINING_TEXTS = 5000
#: Features with the largest log-count ratios that the regression gets.
FEATURES = 40_000
SLICE = 1 << 19


def distinct_ngrams(buf: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None
                    ) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` of each row's distinct character n-grams.

    ``known`` limits the features to those for which it is true.
    """
    starts = (buf & 0xC0) != 0x80  # each character's first byte
    before = np.concatenate([[0], np.cumsum(starts)])
    chars = np.frombuffer(buf.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    ends = before[offsets]
    room = np.repeat(ends[1:], np.diff(ends))
    row = np.repeat(np.arange(len(ends) - 1, dtype=np.int64), np.diff(ends))
    pairs = []
    for n in SIZES:
        m = len(chars) - n + 1
        if m <= 0:
            continue
        h = np.full(m, n, np.uint32)
        for t in range(n):
            h = (h ^ chars[t:t + m]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        h &= np.uint32(BUCKETS - 1)
        inside = np.arange(n, m + n) <= room[:m]
        if known is not None:
            inside &= known[h]
        pairs.append(row[:m][inside] * BUCKETS + h[inside])
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class Classifier:
    """One weight for each feature that counts, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def log_count_ratios(held: np.ndarray, texts: np.ndarray, features: int = FEATURES
                     ) -> tuple[np.ndarray, np.ndarray]:
    """The features that tell most, and their log-count ratios.

    ``held`` has in how many clean and toxic texts each feature occurs, ``texts``
    how many there are.  Features of fewer than three texts don't count.
    """
    ratio = np.log((held[1] + 1) / (texts[1] + 2)) - np.log((held[0] + 1) / (texts[0] + 2))
    ratio[held.sum(0) < 3] = 0
    chosen = np.argsort(-np.abs(ratio), kind="stable")[:features]
    chosen = np.sort(chosen[ratio[chosen] != 0])
    return chosen, ratio[chosen]


def fit(texts: list[np.ndarray], toxic: np.ndarray, features: np.ndarray, ratio: np.ndarray,
        strength: float = 0.1, steps: int = 500, weight: float = 6.0) -> Classifier:
    """Fit on each text's label (0 or 1) and the places of its features in ``features``.

    A toxic text counts ``weight`` times, as there are few of them.
    With labels of one kind only, every text gets that label's prior, and without
    labels a low one.
    """
    toxic = np.asarray(toxic if len(toxic) else [0], np.float64)
    if not len(features) or toxic.min() == toxic.max():
        prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Classifier(np.zeros(0, np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    col, row = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    x = ratio[col]
    scale = 1 / np.sqrt(max(1.0, np.bincount(row, x * x, len(texts)).mean()))
    x *= scale
    weights, bias = np.zeros(len(features)), 0.0
    speed, push = np.zeros(len(features) + 1), 0.9
    rate = 1.0 / max(1.0, np.bincount(row, x * x, len(texts)).max()) * 4
    importance = np.where(toxic == 1, weight, 1.0)
    for _ in range(steps):
        ahead = weights + push * speed[:-1]
        margin = np.bincount(row, x * ahead[col], len(texts)) + bias + push * speed[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) * importance
        slope = np.append(np.bincount(col, x * error[row], len(features)) / len(texts) * 10
                          + strength * ahead / len(texts), error.mean())
        speed = push * speed - rate * slope * np.append(np.ones(len(features)), 1 / rate * 0.1)
        weights, bias = weights + speed[:-1], bias + speed[-1]
    return Classifier(features, weights * ratio * scale, float(bias))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Classifier:
    """Fit on at most ``most`` labelled texts, the same ones on every run.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL take no part.  One task
    counts the sample's n-grams, text by text.  The fit then gets only the features
    chosen from these counts, at most ``FEATURES`` for a text of any length.
    """
    spark = docs.sparkSession
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    # the sample is bounded, so it is sent to the documents
    folder = fresh_folder(spark, "toxicity-sample")
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.lower(F.coalesce("text", F.lit(""))).alias("text"), "toxic").write.parquet(folder)
    sample = spark.read.parquet(folder)

    def count(batches):
        held, texts = np.zeros((2, BUCKETS), np.int32), np.zeros(2)
        for batch in batches:
            label = batch.column("toxic").to_numpy()
            for lo, hi, buf, offsets in text_slices(batch, limit=SLICE):
                row, feature = distinct_ngrams(buf, offsets)
                for k in (0, 1):
                    held[k] += np.bincount(feature[label[lo:hi][row] == k], minlength=BUCKETS
                                           ).astype(np.int32)
            texts += np.bincount(label, minlength=2)
        features, ratio = log_count_ratios(held, texts)
        yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(ratio)], ["feature", "ratio"])

    told = sample.repartition(1).mapInArrow(count, "feature bigint, ratio double").toArrow()
    features, ratio = (told.column(c).to_numpy() for c in ("feature", "ratio"))

    def extract(batches):
        place = np.full(BUCKETS, -1, np.int32)
        place[features] = np.arange(len(features))
        for batch in batches:
            label = batch.column("toxic")
            for lo, hi, buf, offsets in text_slices(batch, limit=SLICE):
                row, feature = distinct_ngrams(buf, offsets, place >= 0)
                cut = np.searchsorted(row, np.arange(hi - lo + 1))
                held = place[feature]
                yield pa.RecordBatch.from_arrays(
                    [label.slice(lo, hi - lo),
                     pa.array([held[a:b].tobytes() for a, b in zip(cut, cut[1:], strict=False)],
                              pa.binary())], ["toxic", "features"])

    rows = sample.mapInArrow(extract, "toxic int, features binary").toArrow()
    return fit([np.frombuffer(f.as_py(), np.int32) for f in rows.column("features")],
               rows.column("toxic").to_numpy(), features, ratio)


def score(docs: DataFrame, classifier: Classifier, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``, the probability that the text is toxic.

    The whole text counts.  A NULL text scores like an empty one.
    """
    others = docs.columns
    kinds = StructType([*docs.schema.fields]).add(name, DoubleType())
    sent = docs.sparkSession.sparkContext.broadcast(
        (classifier.features, classifier.weights, classifier.bias))

    def rate(batches):
        features, weights, bias = sent.value
        table = np.zeros(BUCKETS, np.float32)
        table[features] = weights
        known = table != 0
        for batch in batches:
            margins = np.full(batch.num_rows, bias)
            for lo, hi, buf, offsets in text_slices(batch, "__lower", SLICE):
                row, feature = distinct_ngrams(buf, offsets, known)
                margins[lo:hi] += np.bincount(row, table[feature], hi - lo)
            result = 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others] + [pa.array(result)], [*others, name])

    return docs.withColumn("__lower", F.lower(F.coalesce("text", F.lit("")))).mapInArrow(
        rate, kinds)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with their own columns."""
    classifier = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, classifier, "__toxicity").where(F.col("__toxicity") < limit).drop("__toxicity")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of those not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
