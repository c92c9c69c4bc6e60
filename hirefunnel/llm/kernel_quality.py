"""Quality classifier on document statistics with a Gaussian kernel.

Random Fourier features make a Gaussian kernel linear, so that fitting it takes
one pass: every partition sums its part of the normal equations, the sums are
added up in a tree, and only the small final system is solved on the driver. An
isotonic curve, fitted on labelled rows that the regression has not seen, turns
the ridge score into the chance that a document is good.

Defined cases: null is the empty text and gets a score like any other; a
document labelled more than once counts with its mean label; labels without an
id, a label or a document are left out; without any label, every score is 0.5;
repeated rows are returned as often as they occur.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.llm.common import crc_remainder, durable, map_batches
from hirefunnel.operators.joins import join_lookup

FREQUENCIES = 256
RIDGE = 1e-4
CALIBRATION_STEPS = 2000  # scores are binned this finely before the isotonic fit
MERGE_SUMS = 32
MARKS = [b"!?", b"#*$%&|<>", b".,;:", b"0123456789", string.ascii_uppercase.encode(), string.ascii_lowercase.encode()]
SEED = 5


def text_features(text: str | None) -> list[float]:
    """Shares and sizes that describe how a text is written; no words, so no topic or language."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    size, n = max(len(data), 1), max(len(words), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [counts[list(m)].sum() / size for m in MARKS]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    return [
        *[float(np.sqrt(s)) for s in shares],
        float(counts[128:].sum() / size),
        float(np.log1p(len(words))),
        float(np.log1p(lengths.mean())),
        float(np.log1p(lengths.max())),
        float(np.log1p(lengths.std())),
        len(set(words)) / n,
        len(set(lines)) / max(len(lines), 1),
        float(np.log1p(n / max(len(lines), 1))),
        float((lengths <= 2).mean()),
        float(counts[32] / size),
    ]


def document_features(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """``doc_id`` and ``features`` of every whole text."""
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    per_batch = lambda rows: {"doc_id": rows["doc_id"], "features": [text_features(t) for t in rows["text"]]}
    return map_batches(narrow, lambda: per_batch, "doc_id long, features array<double>")


@dataclass
class QualityModel:
    """Standardised features, their random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def expand(self, features: np.ndarray) -> np.ndarray:
        """The random Fourier features, and a constant."""
        scaled = np.clip((features - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(features), 1))])

    def ridge(self, features: np.ndarray) -> np.ndarray:
        return self.expand(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.ridge(features), self.raw, self.chance), 0, 1)


def summed(rows: DataFrame, expand) -> np.ndarray | None:
    """The normal equations' sums over ``rows``: one matrix per partition, added up in a tree."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                both = np.hstack([expand(np.array(batch["features"].to_pylist())), batch["label"].to_numpy()[:, None]])
                total = total + both.T @ both
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch["total"].to_pylist():
                part = np.frombuffer(part)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    parts = durable(rows.mapInArrow(own, "total binary"))
    left = parts.count()
    while left > MERGE_SUMS:
        left = -(-left // MERGE_SUMS)
        parts = parts.repartition(left).mapInArrow(add, "total binary")
    totals = [np.frombuffer(r["total"]) for r in parts.collect()]
    if not totals:
        return None
    side = int(np.sqrt(len(totals[0])))
    return sum(totals).reshape(side, side)


def isotonic(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing curve nearest to ``labels``: neighbours in the wrong order are pooled. Sorted by value."""
    pools: list[list[float]] = []
    for v, y, w in zip(values, labels, weights):
        pools.append([v * w, y * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit_quality(features: DataFrame, labels: DataFrame, id_col="doc_id", label_col="quality") -> QualityModel | None:
    """A model from all labelled rows; None without any. A quarter of the rows serves to calibrate."""
    mean_labels = (
        labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label"))
        .where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    known = durable(join_lookup(features, mean_labels, "doc_id", how="inner").withColumn("calibrates", F.xxhash64("doc_id") % 4 == 0))
    moments = summed(known, lambda x: np.hstack([x, np.ones((len(x), 1))]))
    if moments is None:
        return None
    n = moments[-2, -2]
    mean = moments[-2, :-2] / n
    spread = np.sqrt(np.maximum(np.diag(moments)[:-2] / n - mean**2, 1e-8))
    random = np.random.default_rng(SEED)
    model = QualityModel(
        mean=mean,
        spread=spread,
        frequencies=random.normal(size=(len(mean), FREQUENCIES)) / np.sqrt(len(mean)),
        phases=random.uniform(0, 2 * np.pi, FREQUENCIES),
        weights=np.zeros(FREQUENCIES + 1),
        raw=np.array([0.0]),
        chance=np.array([0.5]),
    )
    sums = summed(known.where("NOT calibrates"), model.expand)
    if sums is None:
        return model
    gram, target = sums[:-1, :-1], sums[:-1, -1]
    model.weights = np.linalg.solve(gram + RIDGE * gram[-1, -1] * np.eye(len(gram)), target)
    bins = (
        score_features(known.where("calibrates"), model.ridge, ["label"])
        .groupBy(F.round(F.col("score") * CALIBRATION_STEPS).alias("step"))
        .agg(F.avg("score").alias("score"), F.avg("label").alias("label"), F.count("*").alias("n"))
        .where("abs(step) <= 2 * %d" % CALIBRATION_STEPS)
        .orderBy("step")
        .toPandas()
    )
    if len(bins):
        model.raw, model.chance = isotonic(bins["score"].to_numpy(), bins["label"].to_numpy(), bins["n"].to_numpy())
        # A little slope keeps apart what the curve's flat parts would tie.
        model.raw = np.concatenate([[model.raw[0] - 2], model.raw, [model.raw[-1] + 2]])
        model.chance = np.concatenate([[model.chance[0] * 0.9], model.chance, [1 - (1 - model.chance[-1]) * 0.9]])
    return model


def score_features(features: DataFrame, score, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score`` of each row of features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = score(np.array(batch["features"].to_pylist())) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], pa.array(values, pa.float64())], names=[*keep, "score"])

    types = {f.name: f.dataType.simpleString() for f in features.schema}
    return features.mapInArrow(run, ", ".join([*[f"{c} {types[c]}" for c in keep], "score double"]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on all labelled documents given and score every document: ``doc_id``, ``score`` and ``predicted``."""
    features = durable(document_features(docs))
    model = fit_quality(features, labels)
    scored = features.select("doc_id", F.lit(0.5).alias("score")) if model is None else score_features(features, model.score, ["doc_id"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """``docs`` without those that a model of all ``labels`` takes for bad text; without labels all stay."""
    model = fit_quality(document_features(docs, id_col, text_col), labels)
    if model is None:
        return docs

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts])) if len(texts) else [], dtype=float)

    return docs.where(score(text_col) >= 0.5)


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from two thirds of the labels; score every document, marking the held-out third."""
    remainder = crc_remainder(F.col("doc_id"), 3)
    held_out = F.coalesce(remainder == 1, F.lit(False)).alias("held_out")
    return score_quality(docs, labels.where(remainder != 1)).select("doc_id", held_out, "score", "predicted")
