"""Phrases whose words keep company: frequent runs of words that occur together more often than by chance.

Every run of up to ``LONGEST`` words has a Rabin-Karp fingerprint, taken from
prefix sums over all texts of a batch. Passes over the texts count fingerprints
of one width after the other, and a run takes part only if both runs inside it,
one word shorter, were frequent. That is told by a bit table of fixed size, which
may let a rare run through but never loses a frequent one; the more phrases a
corpus has, the more rare runs travel, and results stay the same.

Only runs that pass all tables become text. Each task points at one occurrence
of a fingerprint and compares every other one with it byte by byte, so runs that
merely share a fingerprint are counted apart. The final counts are those of
texts, not of fingerprints.

A phrase's score is that of its weakest cut: how much more often its two parts
stand together than their own counts would give. Phrases that nearly always
occur within a longer one are left to it.

Defined cases: a null text is empty; a null language counts as ``und``; case of
A-Z and spacing don't matter; repeated rows count as often as they occur; a table
without frequent phrases gives no row.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirefunnel.llm.common import durable, map_batches
from hirefunnel.llm.word_runs import BREAK, SPACE, Words, byte_table, find_words, mixed, portions

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
UNKNOWN = "und"
ENDS_PIECE = b".,;:!?\n\x0b\x0c\r"
WORD_BYTES = byte_table(lambda b: BREAK if b in ENDS_PIECE else SPACE if b in b" \t" else ord(chr(b).lower()) if b < 0x80 else b)
TABLE_BITS = 26
FINGERPRINTED = 3  # widths counted by fingerprint; few longer runs are left by then, and these are counted as texts


def same_language(rows: dict) -> list[tuple[str, list]]:
    """The batch's texts by language."""
    found: dict[str, list] = {}
    for lang, text in zip(rows["lang"], rows["text"]):
        found.setdefault(UNKNOWN if lang is None else lang, []).append(text)
    return list(found.items())


def language_number(lang: str) -> np.uint64:
    """What tells a language's fingerprints from those of the same words in others."""
    return find_words([lang.encode().hex()], WORD_BYTES).hashes(np.zeros(1, np.int64), 1)[0]


def passing(fingerprints: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which fingerprints have their bit in the table."""
    bit = fingerprints >> np.uint64(64 - TABLE_BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def likely_runs(words: Words, own: np.uint64, width: int, tables: list[np.ndarray]) -> np.ndarray:
    """First words of the runs of ``width`` words all of whose counted parts were frequent."""
    first = words.runs(width)
    inner = min(width - 1, len(tables))
    if inner:
        frequent = np.zeros(len(words.starts), bool)
        parts = words.runs(inner)
        frequent[parts] = passing(mixed(words.hashes(parts, inner) + own), tables[inner - 1])
        for i in range(width - inner + 1):
            first = first[frequent[first + i]]
    return first


def frequent_bits(docs: DataFrame, width: int, tables: list[np.ndarray], min_count: int) -> np.ndarray:
    """The bit table of all fingerprints of ``width`` words that occur ``min_count`` times.

    Half of each fingerprint travels. Runs that share it are counted together,
    which can only let a rare one through.
    """

    def per_batch(rows: dict) -> dict:
        found, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for lang, texts in same_language(rows):
            own = language_number(lang)
            for part in portions(texts):
                words = find_words(texts[part], WORD_BYTES)
                fingerprints = mixed(words.hashes(likely_runs(words, own, width, tables), width) + own)
                distinct, n = np.unique((fingerprints >> np.uint64(32)).astype(np.uint32), return_counts=True)
                found.append(distinct)
                counts.append(n)
        return {"fingerprint": np.concatenate(found).view(np.int32), "n": np.concatenate(counts)}

    counted = map_batches(docs, lambda: per_batch, "fingerprint int, n int").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("fingerprint", 32 - TABLE_BITS)
    places = counted.where(F.col("n") >= min_count).groupBy(F.shiftright(bit, 6).alias("place"))
    bits = places.agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {32 - TABLE_BITS}) & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return table.view(np.uint64)


def distinct_runs(words: Words, first: np.ndarray, width: int, fingerprints: np.ndarray) -> dict[str, int]:
    """Each run's text and its number of occurrences; ``first`` are the runs' first words."""
    if not len(first):
        return {}
    starts, ends = words.starts[first], words.ends[first + width - 1]
    _, one, number, n = np.unique(fingerprints, return_index=True, return_inverse=True, return_counts=True)
    pointed = one[number]
    differs = ends - starts != ends[pointed] - starts[pointed]
    size = np.where(differs, 1, ends - starts)
    firsts = np.cumsum(size) - size
    within = np.arange(size.sum()) - np.repeat(firsts, size)
    unlike = words.data[np.repeat(starts, size) + within] != words.data[np.repeat(starts[pointed], size) + within]
    differs |= np.logical_or.reduceat(unlike, firsts)
    data = words.data.tobytes()
    text = lambda i: data[starts[i] : ends[i]].decode("utf-8", "replace")
    n = n - np.bincount(number[differs], minlength=len(n))
    found = {text(i): int(k) for i, k in zip(one, n)}
    for i in np.flatnonzero(differs):
        found[text(i)] = found.get(text(i), 0) + 1
    return found


def frequent_runs(docs: DataFrame, min_count: int = MIN_COUNT, text_col="text", lang_col="lang") -> DataFrame:
    """``lang``, ``phrase``, ``width`` and ``n`` of all frequent runs; and each language's words in all, with width 0."""
    narrow = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    tables: list[np.ndarray] = []
    for width in range(1, FINGERPRINTED + 1):
        tables.append(frequent_bits(narrow, width, tables, min_count))

    def per_batch(rows: dict) -> dict:
        found = []
        for lang, texts in same_language(rows):
            own = language_number(lang)
            for part in portions(texts):
                words = find_words(texts[part], WORD_BYTES)
                found.append((lang, "", 0, len(words.starts)))
                for width in range(1, LONGEST + 1):
                    first = likely_runs(words, own, width, tables)
                    fingerprints = mixed(words.hashes(first, width) + own)
                    if width <= FINGERPRINTED:
                        kept = passing(fingerprints, tables[width - 1])
                        first, fingerprints = first[kept], fingerprints[kept]
                    found += [(lang, text, width, n) for text, n in distinct_runs(words, first, width, fingerprints).items()]
        return dict(zip(("lang", "phrase", "width", "n"), map(list, zip(*found)))) if found else {k: [] for k in ("lang", "phrase", "width", "n")}

    counted = map_batches(narrow, lambda: per_batch, "lang string, phrase string, width int, n long")
    return counted.groupBy("lang", "phrase", "width").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("width") == 0))


def weakest_cuts(runs: DataFrame) -> DataFrame:
    """Phrases of two or more words with the counts ``l`` and ``r`` of their weakest cut's parts, and its score."""
    joined = lambda words, start, length: F.array_join(F.slice(words, start, length), " ")
    words = F.split("phrase", " ")
    cuts = runs.where("width > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("width") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "k", joined(words, F.lit(1), F.col("k")).alias("left"), joined(words, F.col("k") + 1, F.col("width") - F.col("k")).alias("right"))
    part = lambda side, count: runs.where("width > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    totals = runs.where("width = 0").select("lang", "n")
    counted = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda c: F.col(c).cast("decimal(38,0)")  # products may pass 64 bits
    score = F.call_function("div", 1000 * exact("a") * exact("n"), exact("l") * exact("r"))
    weakest = counted.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.*").drop("k")


def within_longer(runs: DataFrame) -> DataFrame:
    """The phrases inside longer ones, with the highest count of such a longer one."""
    words = F.split("phrase", " ")
    spans = F.expr("flatten(transform(sequence(2, width - 1), k -> transform(sequence(1, width - k + 1), i -> struct(i, k))))")
    inner = runs.where("width > 2").select("lang", "n", words.alias("words"), F.explode(spans).alias("span"))
    text = F.array_join(F.slice("words", F.col("span.i"), F.col("span.k")), " ")
    return inner.groupBy("lang", text.alias("phrase")).agg(F.max("n").alias("longer"))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = 100, top: int = TOP, text_col="text", lang_col="lang") -> DataFrame:
    """Each language's ``top`` phrases by score, then count, then text.

    A phrase is left out if a longer one around it occurs at least
    ``covered_percent`` of its own times.
    """
    runs = durable(frequent_runs(docs, min_count, text_col, lang_col))
    scored = weakest_cuts(runs).join(within_longer(runs), ["lang", "phrase"], "left")
    alone = scored.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
