"""Resampling documents toward a target distribution.

A document's features are its runs of 1 to ``LONGEST_RUN`` words, dealt into
``BUCKETS`` buckets by their CRC-32. Each bucket gains what the target text has
more of it than the documents have. A document's weight is the sum over its
features, and the highest weights, each with its own random number added, are a
draw without replacement in proportion to importance.

CRC-32 is linear: a run's checksum is a constant of its length, XORed with one
number for every byte value and its distance from the run's end. These numbers
come from a table, and one reduction over all runs of many texts gives every
checksum. Runs longer than the table are folded block by block.

Only the buckets' counts are gathered, ``BUCKETS`` numbers however large the
corpus. Ranks come from a range sort, so no task sees all documents.

Defined cases: null and empty texts have no features, weight 0, and aren't
drawn, nor are documents without an id; ties go to the smaller id; repeated rows
count and are returned as often as they occur; without any target text every
word counts against a document.
"""

import math
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.llm.common import durable, map_batches
from hirefunnel.llm.word_runs import SPACE, Words, byte_table, find_words, portions
from hirefunnel.operators.synthetic import with_dense_index

LONGEST_RUN = 3
BUCKETS = 10_000
PERCENT = 5
MIN_WORDS = 20
SEED = 42
TABLE_BYTES = 256
# Digits, letters in lower case and everything beyond ASCII are parts of words.
WORD_BYTES = byte_table(lambda b: b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else SPACE)


def position_table() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a checksum, by distance from the end and value; and the checksum of n zero bytes."""
    zeros = np.array([crc32(bytes(n)) for n in range(TABLE_BYTES + 1)], np.uint32)
    last = np.array([crc32(bytes([b])) ^ int(zeros[1]) for b in range(256)], np.uint32)
    parts = [last]
    for _ in range(TABLE_BYTES - 1):  # one more byte behind
        parts.append(parts[-1] >> np.uint32(8) ^ last[parts[-1] & 255])
    return np.concatenate(parts), zeros


def folded(data: np.ndarray, table: np.ndarray, zeros: np.ndarray) -> int:
    """The checksum of a run longer than the table: each block takes up the checksum of what is before it."""
    first = len(data) % TABLE_BYTES
    crc = crc32(data[:first].tobytes())
    from_end = np.arange(TABLE_BYTES - 1, -1, -1) << 8
    for own in np.bitwise_xor.reduce(table[from_end | data[first:].reshape(-1, TABLE_BYTES)], axis=1).tolist():
        before = [int(table[from_end[i] | (crc >> 8 * i & 255)]) for i in range(4)]
        crc = own ^ int(zeros[TABLE_BYTES])
        for part in before:
            crc ^= part
    return crc


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of bytes; none may be empty."""
    lengths = ends - starts
    short = lengths <= TABLE_BYTES
    found = np.zeros(len(starts), np.uint32)
    if short.any():
        size = lengths[short]
        firsts = np.cumsum(size) - size
        place = np.arange(size.sum()) + np.repeat(starts[short] - firsts, size)
        from_end = np.repeat(ends[short] - 1, size) - place
        found[short] = np.bitwise_xor.reduceat(table[from_end << 8 | data[place]], firsts) ^ zeros[size]
    for i in np.flatnonzero(~short):
        found[i] = folded(data[starts[i] : ends[i]], table, zeros)
    return found


def run_buckets(words: Words, table: np.ndarray, zeros: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and bucket of every feature."""
    docs, buckets = [], []
    for width in range(1, LONGEST_RUN + 1):
        first = words.runs(width)
        docs.append(words.doc[first])
        buckets.append(checksums(words.data, words.starts[first], words.ends[first + width - 1], table, zeros) % BUCKETS)
    return np.concatenate(docs), np.concatenate(buckets)


def bucket_counts(texts: DataFrame, text_col="text") -> list[int]:
    """How many features of all texts fall into each bucket."""

    def start():
        table, zeros = position_table()

        def per_batch(rows: dict) -> dict:
            total = np.zeros(BUCKETS, np.int64)
            for part in portions(rows["text"]):
                total += np.bincount(run_buckets(find_words(rows["text"][part], WORD_BYTES), table, zeros)[1], minlength=BUCKETS)
            used = np.flatnonzero(total)
            return {"bucket": used, "n": total[used]}

        return per_batch

    counted = map_batches(texts.select(F.col(text_col).alias("text")), start, "bucket long, n long")
    counts = [0] * BUCKETS
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents."""
    all_raw, all_target = sum(raw) + BUCKETS, sum(target) + BUCKETS
    ratio = lambda s, t: ((t + 1) * all_raw) / ((s + 1) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(raw, target)], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_col="doc_id", text_col="text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def start():
        table, zeros = position_table()

        def per_batch(rows: dict) -> dict:
            found: dict[str, list] = {"n_words": [], "n_features": [], "weight": []}
            for part in portions(rows["text"]):
                words = find_words(rows["text"][part], WORD_BYTES)
                doc, bucket = run_buckets(words, table, zeros)
                size = part.stop - part.start
                found["n_words"].append(np.bincount(words.doc, minlength=size))
                found["n_features"].append(np.bincount(doc, minlength=size))
                found["weight"].append(np.bincount(doc, gains[bucket], minlength=size).astype(np.int64))
            return {"doc_id": rows["doc_id"], **{k: np.concatenate(v or [np.zeros(0, np.int64)]) for k, v in found.items()}}

        return per_batch

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(narrow, start, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Every document with its features' number and weight, its ``score`` and, if it is drawn, its ``rank``.

    Drawn are ``percent`` of the documents with at least ``min_words`` words.
    """
    weighted = document_weights(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    may_be_drawn = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    scored = weighted.withColumn("score", score).withColumn("_out", (~may_be_drawn).cast("int")).withColumn("_order", -F.col("score"))
    # Kept, because sorting by range reads its input twice.
    ranked = with_dense_index(durable(scored.drop("n_words")), ["_out", "_order", "doc_id"], "_place")
    drawn = ranked.where("_out = 0").count() * percent // 100
    rank = F.when((F.col("_out") == 0) & (F.col("_place") < drawn), F.col("_place") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
