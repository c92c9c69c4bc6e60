"""Per-document operators against plain brute-force versions, on odd rows too."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from llm_rows import empty_documents, odd_documents, words

from hirefunnel.llm import compression_language, host_rules, kernel_quality, shared_prefix_bpe, word_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def brute_statistics(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    repeated = {i + j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(8)}
    lines = text.split("\n")
    duplicates = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)


def test_statistics_match_brute_force(spark):
    phrase = " ".join(words(1, 12))
    texts = [f"{phrase} x {phrase}", "a b\na b\n\n\na b c # | <", " ".join(["again"] * 30), f"{phrase}\n{phrase}\n{phrase}"]
    docs = odd_documents(spark, texts)
    got = Counter(tuple(r)[:6] for r in host_rules.apply_host_rules(docs).collect())
    assert got == Counter((r.doc_id, *brute_statistics(r.text)) for r in docs.collect())
    assert host_rules.apply_host_rules(empty_documents(spark)).count() == 0


def test_only_a_clearly_bad_host_is_rejected(spark):
    good, bad = " ".join(words(2, 50)), "too short"
    hosts = {"bad": [bad] * 190 + [good] * 10, "new": [bad, good], **{f"ok{i}": [good] * 95 + [bad] * 5 for i in range(8)}}
    rows = [(i, t, h) for i, (h, t) in enumerate((h, t) for h, texts in hosts.items() for t in texts)]
    found = host_rules.apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.host for r in found if not r.kept and not r.base_failed} == {"bad"}


def test_tokens_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    docs = odd_documents(spark, ["I'll go,  we've   been; don't", "1234567 8.9", "aaaaaaaaaaaaaaaaaaaaaab " * 9, " ".join(words(3, 3000, "theinaorsé"))])
    texts = {(r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()): r.text or "" for r in docs.collect()}
    found = shared_prefix_bpe.encode_documents(docs, shared_prefix_bpe.load_tokenizer(TOKENIZER)).collect()
    assert len(found) == docs.count()
    for r in found:
        ids = library.encode(texts[r.doc_id, r.decoded_sha256], add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def greedy_pieces(word, initial, continuing):
    at, n = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in (continuing if at else initial)), None)
        if end is None:
            return 0
        at, n = end, n + 1
    return n


def test_word_pieces_match_greedy_search():
    pieces = set(words(4, 60, "ab")) | set(words(5, 60, "abc"))
    initial, continuing = {p for p in pieces if len(p) % 2}, pieces | {"a"}
    counter = word_pieces.PieceCounter(sorted(initial), sorted(continuing))
    for word in words(6, 3000, "abc") + ["".join(words(i, 6, "ab")) for i in range(300)]:
        assert counter.count(word) == greedy_pieces(word, initial, continuing), word


def test_word_counts_on_odd_rows(spark):
    pieces = word_pieces.load_pieces(TOKENIZER)
    found = word_pieces.count_tokens(odd_documents(spark), *pieces).collect()
    assert len(found) == 11 and {r.doc_id: r.n_tokens for r in found}[4] == 0
    assert all(r.n_tokens >= r.n_words and r.n_unknown == 0 for r in found)


def test_languages_are_told_apart(spark):
    vocabularies = {"aa": words(31, 80), "bb": words(32, 80), "cc": words(33, 80)}
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(vocabularies[k], k=60)), k) for i in range(300) for k in [sorted(vocabularies)[i % 3]]]
    found = compression_language.identify_held_out(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    truth = {i: k for i, _, k in rows}
    held_out = [r for r in found.collect() if r.held_out]
    assert held_out and sum(r.lang_pred == truth[r.doc_id] for r in held_out) >= 0.95 * len(held_out)


def test_dictionaries_hold_whole_texts(spark):
    texts = [" ".join(words(i, 5000)) for i in range(3)]
    rows = [(i, t, "aa") for i, t in enumerate([*texts, None, "½ ②"])]
    found = compression_language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))["aa"]
    assert Counter(found.decode().split()) == Counter(" ".join(texts).split())


def test_letters_are_told_by_their_class(spark):
    assert compression_language.letters_only("Eins½ ②, हिन्दी_3").decode() == "eins हिन्दी"
    rows = [(1, "½ ²", None), (2, "①", None), (3, "\u0301", None), (4, "ह", None), (5, "a text", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = compression_language.identify_languages(docs, compression_language.learn_dictionaries(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", 4: "aa", 5: "aa"}


def test_language_is_that_of_the_smallest_size(spark):
    """Each text compressed with each dictionary in a plain loop."""
    import zstandard

    dictionaries = {k: " ".join(words(n, 400)).encode() for n, k in enumerate(["aa", "bb", "cc"])}
    texts = [" ".join(words(n % 3, 400)[n : n + 30]) for n in range(30)]

    def size(text, dictionary):
        own = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return len(zstandard.ZstdCompressor(level=3, dict_data=own, write_content_size=False, write_dict_id=False).compress(text.encode()))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in compression_language.identify_languages(docs, dictionaries).collect()}
    assert found == {i: min(dictionaries, key=lambda k: size(t, dictionaries[k])) for i, t in enumerate(texts)}


def test_texts_without_letters_have_no_language(spark):
    found = compression_language.identify_held_out(odd_documents(spark)).collect()
    assert len(found) == 11
    assert {r.lang_pred for r in found if r.doc_id in (3, 4, 5, 6)} == {"und"}
    assert compression_language.identify_held_out(empty_documents(spark)).count() == 0


def test_quality_on_held_out_labels(spark):
    rows, labels = [], []
    for i in range(900):
        text, good = " ".join(words(i, 40 + i % 90)), i % 3 > 0
        rows.append((i, text if good else text.upper().replace(" ", "!! "), "en", "a"))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame([*labels, (None, 1), (5, None), (10**9, 0)], "doc_id long, quality int")
    found = [r for r in kernel_quality.score_held_out(docs, known).collect() if r.held_out]
    truth = dict(labels)
    assert found and sum(r.predicted == truth[r.doc_id] for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (1, 0), (7, 0), (None, None)]])
def test_quality_with_hardly_any_label(spark, labels):
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    assert kernel_quality.score_quality(odd_documents(spark), known).where("score BETWEEN 0 AND 1").count() == 11
    assert kernel_quality.score_quality(empty_documents(spark), known).count() == 0
