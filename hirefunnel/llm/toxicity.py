"""Toxicity scores by logistic regression on hashed words, word pairs and skip-grams.

The model is fitted by FTRL-proximal: every coordinate has its own learning
rate, and an L1 penalty keeps a weight at zero until enough documents speak for
it. What remains are some hundred weights, small enough to go to every task.

A text's features are its words, the first ``STEM_BYTES`` of each word (insults
are inflected too), pairs of neighbours, and pairs with one word between. Each
counts by the root of its share, so that a rare word weighs less in a long text.

It is fitted on at most ``FIT_DOCS`` labelled documents, whole texts, drawn by a
hash of their ids; one task reads them ``EPOCHS`` times, one after the other, as
the method needs. Every document is scored.

While fitting, features share ``BUCKETS`` coordinates. A weight is then given
only to the features that were seen often in its coordinate, so that a long
document isn't condemned for a rare word that falls into the wrong one.

Defined cases: a null or empty text has no features and gets the score that the
constant alone gives; labels without an id or a value are left out; a document
labelled more than once counts with its highest label; without any labelled
document every score is 0; repeated rows are returned as often as they occur.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.llm.common import crc_remainder, map_batches, use_text_batches
from hirefunnel.llm.word_runs import SPACE, Words, byte_table, find_words, mixed, portions
from hirefunnel.operators.joins import join_lookup

FIT_DOCS = 10_000
EPOCHS = 4
BUCKETS = 1 << 22
RATE, SMOOTHING = 1.0, 1.0  # of the per-coordinate learning rates
L1, L2 = 3.0, 0.0
MIN_DOCS = 4  # in which a feature must occur to carry a weight
STEM_BYTES = 5
WORD_BYTES = byte_table(lambda b: b if b >= 0x80 or chr(b).isalnum() else SPACE)
STEM, PAIR, SKIP = (np.uint64(n) for n in (7, 3, 5))  # tell the kinds of features apart
Example = tuple[np.ndarray, np.ndarray, float, bool]


def feature_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document number and 64-bit key of every word, stem, pair of neighbours, and pair with one word between."""
    single = words.hashes(np.arange(len(words.starts)), 1)
    docs, keys = [words.doc, words.doc], [single, mixed(words.stem_hashes(STEM_BYTES) + STEM)]
    for gap, factor in ((1, PAIR), (2, SKIP)):
        together = words.doc[gap:] == words.doc[:-gap]
        docs.append(words.doc[gap:][together])
        keys.append(mixed(single[:-gap][together] * factor + single[gap:][together]))
    return np.concatenate(docs), np.concatenate(keys)


def text_words(texts: list[str | None]) -> Words:
    return find_words([t and t.lower() for t in texts], WORD_BYTES)


def amounts(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """What a feature found ``counts`` times in a text of ``n_words`` counts."""
    return 2 * np.sqrt(counts / np.sqrt(n_words))


def fit_ftrl(examples: Iterable[Example]) -> tuple[np.ndarray, np.ndarray, float]:
    """Keys with their weights, and the constant, from (distinct keys, amounts, label, whether it is the last epoch)."""
    constant = BUCKETS  # the last coordinate; it has no penalty
    pull, squares, penalty = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, L1)
    penalty[constant] = 0
    seen = []

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= penalty[at], 0.0, (np.sign(z) * penalty[at] - z) / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2))

    for keys, amount, label, last in examples:
        buckets = (keys % np.uint64(BUCKETS)).astype(np.int64)
        at, x = np.append(buckets, constant), np.append(amount, 1.0)
        w = weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        root = np.sqrt(squares[at])
        pull[at] += slope - (np.sqrt(squares[at] + slope**2) - root) / RATE * w
        squares[at] += slope**2
        if last:
            seen.append(keys[np.abs(pull[buckets]) > L1])
    found, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
    found = found[counts >= MIN_DOCS]
    learned = weights((found % np.uint64(BUCKETS)).astype(np.int64))
    return found[learned != 0], learned[learned != 0], float(weights(np.array([constant]))[0])


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
    """One example for each row with ``text``, ``label`` and ``last``."""
    for batch in batches:
        rows = batch.to_pydict()
        for part in portions(rows["text"]):
            words = text_words(rows["text"][part])
            doc, keys = feature_keys(words)
            size = part.stop - part.start
            n_words = np.maximum(np.bincount(words.doc, minlength=size), 1)
            by_doc = np.split(keys[np.argsort(doc, kind="stable")], np.cumsum(np.bincount(doc, minlength=size))[:-1])
            for own, n, label, last in zip(by_doc, n_words, rows["label"][part], rows["last"][part]):
                distinct, counts = np.unique(own, return_counts=True)
                yield distinct, amounts(counts, n), label, last


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", label_col="toxic") -> tuple[np.ndarray, np.ndarray, float] | None:
    """The sorted keys of features with a weight, their weights, and the constant; None without any labelled document."""
    known = (
        labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label"))
        .where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    sample = known.join(ids, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCS)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    use_text_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, constant = fit_ftrl(examples(batches))
        yield pa.RecordBatch.from_pydict({"key": [*keys.view(np.int64).tolist(), None], "weight": [*weights.tolist(), constant]})

    # Only the sample's texts move; they are repeated and put in order where they are read.
    gathered = join_lookup(texts, sample, "doc_id", how="inner").repartition(1)
    epochs = gathered.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(EPOCHS)))).withColumn("last", F.col("epoch") == EPOCHS)
    in_order = epochs.sortWithinPartitions("epoch", F.xxhash64("doc_id", "epoch"), "doc_id", "text")
    found = in_order.select("text", "label", "last").mapInArrow(run, "key long, weight double").toArrow().sort_by("key")
    *weights, constant = found["weight"].to_pylist() or [0.0]  # the constant's key is null, which sorts last
    if constant == 0:
        return None
    learned = np.array(found["key"].drop_null().to_pylist(), np.int64).view(np.uint64), np.array(weights)
    order = np.argsort(learned[0])
    return learned[0][order], learned[1][order], constant


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float] | None, id_col="doc_id", text_col="text") -> DataFrame:
    """``doc_id``, ``score`` (the chance that the text is toxic) and ``predicted`` of every document."""
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if model is None:
        return narrow.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    keys, weights, constant = model

    def start():
        known = np.zeros(1 << 16, bool)  # most features have no weight, which their first bits tell
        known[keys >> np.uint64(48)] = True

        def sums(texts: list[str | None]) -> np.ndarray:
            words = text_words(texts)
            doc, found = feature_keys(words)
            likely = known[found >> np.uint64(48)]
            doc, found = doc[likely], found[likely]
            place = np.searchsorted(keys, found)
            hit = keys[np.minimum(place, len(keys) - 1)] == found if len(keys) else likely[:0]
            pairs, counts = np.unique(doc[hit] * len(keys) + place[hit], return_counts=True)
            doc, place = np.divmod(pairs, max(len(keys), 1))
            n_words = np.bincount(words.doc, minlength=len(texts))
            return constant + np.bincount(doc, weights[place] * amounts(counts, n_words[doc]), minlength=len(texts))

        def per_batch(rows: dict) -> dict:
            total = np.concatenate([sums(rows["text"][part]) for part in portions(rows["text"])] or [np.zeros(0)])
            return {"doc_id": rows["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))}

        return per_batch

    return map_batches(narrow, start, "doc_id long, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from four fifths of the labels; score every document, marking the held-out fifth."""
    remainder = crc_remainder(F.col("doc_id"), 5)
    held_out = F.coalesce(remainder == 0, F.lit(False)).alias("held_out")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(remainder != 0)))
    return scored.select("doc_id", held_out, "score", "predicted")
