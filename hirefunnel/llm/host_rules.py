"""Document rules with verdicts per host.

Each document gets word, symbol and repetition counts and a base verdict. The
share of failing documents is then estimated per host: a beta prior fitted to
all hosts pulls the rate of a host with few documents toward the overall rate,
so that two bad pages don't condemn a site. A host is rejected only when its
rate is above ``max_rate`` by two posterior standard deviations, and its verdict
is joined back to all its documents.

Defined cases: a null or empty text has no words and fails; a null host has no
host verdict; repeated rows count and are returned as often as they occur; an
empty table gives an empty result.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.llm.common import durable, map_batches
from hirefunnel.operators.joins import join_lookup

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_RATE = 0.5
RULES = ("too_short", "repetitive")
STATISTICS = "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list, width: int = WINDOW) -> int:
    """Words inside a ``width``-word window that occurs at least twice; ``width`` is a power of two.

    Windows are numbered exactly, not hashed: pairs of numbered halves are
    numbered again until the halves make up the whole width.
    """
    n = len(words)
    if n <= width:
        return 0
    number = {w: i for i, w in enumerate(set(words))}
    codes = np.fromiter(map(number.__getitem__, words), np.int64, n)
    half = 1
    while half < width:
        pairs = codes[:-half] * n + codes[half:]
        distinct, codes, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(pairs):
            return 0
        half *= 2
    starts = np.flatnonzero(counts[codes] > 1)
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes split on exactly the six ASCII space characters
    seen: set[bytes] = set()
    duplicates = 0
    for line in data.split(b"\n"):
        if line in seen:
            duplicates += 1
        elif line.strip():
            seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        repeated_words(words),
    )


def document_statistics(docs: DataFrame, id_col="doc_id", text_col="text", host_col="source") -> DataFrame:
    """One row per document with its counts and the two base rules' failures."""

    def per_batch(rows: dict) -> dict:
        values = list(zip(*map(text_statistics, rows["text"]))) or [()] * 5
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return {"doc_id": rows["doc_id"], "host": rows["host"], **dict(zip(names, values))}

    narrow = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text")
    )
    return map_batches(narrow, lambda: per_batch, STATISTICS).withColumns(
        {
            "too_short": F.col("n_words") < MIN_WORDS,
            "repetitive": 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"),
        }
    )


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution of failure rates: ``failed`` of ``failed + passed`` pseudo-documents."""

    failed: float
    passed: float


def fit_prior(hosts: DataFrame, failures: str) -> BetaPrior:
    """The prior that matches the mean and the spread of the hosts' rates beyond chance (moments)."""
    x, n = F.col(failures), F.col("n_docs")
    total = hosts.agg(F.sum(x).alias("x"), F.sum(n).alias("n"), F.count("*").alias("k"), F.sum(n * n.cast("double")).alias("n2")).first()
    if not total["n"]:
        return BetaPrior(1.0, 1.0)
    mean = (total["x"] + 0.5) / (total["n"] + 1)
    spread = hosts.agg(F.sum(n * F.pow(x / n - F.lit(mean), 2)).alias("s")).first()["s"]
    chance = mean * (1 - mean)
    free = total["n"] - total["n2"] / total["n"] - (total["k"] - 1)
    excess = (spread - chance * (total["k"] - 1)) / (chance * free) if free > 0 else 0.5
    excess = min(max(excess, 1e-4), 0.5)
    strength = 1 / excess - 1
    return BetaPrior(mean * strength, (1 - mean) * strength)


def host_rates(statistics: DataFrame) -> DataFrame:
    """Per host: documents, failures and shrunk rate of each rule and of any rule, and its verdict."""
    any_rule = F.col("too_short") | F.col("repetitive")
    hosts = durable(
        statistics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(any_rule).alias("failed"),
            *[F.count_if(r).alias(f"failed_{r}") for r in RULES],
        )
    )
    for failures in ("failed", *(f"failed_{r}" for r in RULES)):
        prior = fit_prior(hosts, failures)
        weight = F.col("n_docs") + F.lit(prior.failed + prior.passed)
        hosts = hosts.withColumn(failures.replace("failed", "rate"), (F.col(failures) + F.lit(prior.failed)) / weight)
        if failures == "failed":
            hosts = hosts.withColumn("deviation", F.sqrt(F.col("rate") * (1 - F.col("rate")) / (weight + 1)))
    return hosts


def apply_host_rules(docs: DataFrame, id_col="doc_id", text_col="text", host_col="source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``kept`` and its host's failure rate."""
    statistics = durable(document_statistics(docs, id_col, text_col, host_col))
    verdicts = host_rates(statistics).select(
        "host", F.col("rate").alias("host_rate"), (F.col("rate") - 2 * F.col("deviation") > max_rate).alias("host_rejected")
    )
    base_failed = F.col("too_short") | F.col("repetitive")
    return (
        join_lookup(statistics, verdicts, "host")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & ~F.coalesce("host_rejected", F.lit(False)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "host", "host_rate",
        )
    )
