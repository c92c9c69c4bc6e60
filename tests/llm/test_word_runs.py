"""Phrases, importance weights and toxicity scores: brute force over odd rows, and held-out accuracy."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from llm_rows import empty_documents, odd_documents, words

from hirefunnel.llm import importance_resampling, phrase_mining, toxicity
from hirefunnel.llm.word_runs import find_words

LOWER = {c: c + 32 for c in range(65, 91)}


def brute_phrases(rows, least, top):
    """The ranked phrases by the definition, from counts of every run of words."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, l, r, total[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return out


def test_phrases_match_brute_force(spark):
    rng, vocabulary = random.Random(4), ["of", "the", "Old", "é中", "town", "to", "to\x00x"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(300)) for _ in range(12)]
    docs = odd_documents(spark, [*texts, "again " * 400])
    got = [tuple(r) for r in phrase_mining.mine_phrases(docs, min_count=20, top=60).collect()]
    assert sorted(got) == sorted(brute_phrases([(r.lang, r.text) for r in docs.collect()], 20, 60)) and len(got) > 40
    assert phrase_mining.mine_phrases(empty_documents(spark)).count() == 0


def test_runs_with_equal_fingerprints_are_counted_apart():
    found = find_words(["one two three two one two"], phrase_mining.WORD_BYTES)
    same = np.zeros(6, np.uint64)
    assert phrase_mining.distinct_runs(found, np.arange(6), 1, same) == {"one": 2, "two": 3, "three": 1}


def test_checksums_match_the_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 5000).astype(np.uint8)
    starts = rng.integers(0, 3000, 300)
    ends = starts + np.r_[rng.integers(1, 300, 280), rng.integers(256, 2000, 18), 256, 512]
    found = importance_resampling.checksums(data, starts, ends, *importance_resampling.position_table())
    assert found.tolist() == [crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def brute_features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(found), [crc32(" ".join(found[i : i + k]).encode()) % 10_000 for k in (1, 2, 3) for i in range(len(found) - k + 1)]


def test_resampling_matches_brute_force(spark):
    docs = odd_documents(spark, [" ".join(words(i, 15 + i)) for i in range(120)])
    target = spark.createDataFrame([(1, " ".join(words(119, 90))), (2, None)], "item_id long, text string")
    rows = [(r.doc_id, *brute_features(r.text)) for r in docs.collect()]
    raw, wanted = Counter(b for r in rows for b in r[2]), Counter(brute_features(" ".join(words(119, 90)))[1])
    share = lambda b: ((wanted[b] + 1) * (raw.total() + 10_000)) / ((raw[b] + 1) * (wanted.total() + 10_000))
    want = []
    for i, n, buckets in rows:
        weight = sum(math.floor(1000 * math.log(share(b))) for b in buckets)
        chance = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want.append((i, n, len(buckets), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(chance)))))
    drawn = sorted((-s, i) for i, n, _, _, s in want if n >= 20 and i is not None)
    ranks = {i: k + 1 for k, (_, i) in enumerate(drawn[: len(drawn) * 5 // 100])}
    got = Counter(tuple(r) for r in importance_resampling.resample(docs, target).collect())
    assert got == Counter((i, f, w, s, ranks.get(i)) for i, _, f, w, s in want) and len(ranks) == 5
    assert importance_resampling.resample(empty_documents(spark), target).count() == 0
    assert importance_resampling.resample(docs, target.where("false")).where("rank IS NOT NULL").count() == 5


def test_toxic_texts_are_told_apart(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(900):
        text, toxic = words(i, rng.randint(20, 120)), i % 5 == 0
        for _ in range(len(text) // 15 * toxic):
            text[rng.randrange(len(text))] = "zzrude" + rng.choice(["", "er", "ly"])  # a made-up insult
        rows.append((i, " ".join(text).upper() if i % 7 == 0 else " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1), (5, None), (10**9, 0)], "doc_id long, toxic int")
    found = [r for r in toxicity.score_held_out(docs, known).collect() if r.held_out]
    assert len(found) > 100 and sum(r.predicted == dict(labels)[r.doc_id] for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (1, 0), (7, 0), (None, None)]])
def test_toxicity_with_hardly_any_label(spark, labels):
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(odd_documents(spark), known)
    assert toxicity.score_toxicity(odd_documents(spark), model).where("score BETWEEN 0 AND 1").count() == 11
    assert toxicity.score_toxicity(empty_documents(spark), model).count() == 0
