"""Made-up documents for the text operators' tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kind int, row string, _row string"


def words(seed: int, n: int, alphabet: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n)]


def odd_documents(spark, texts=()):
    """Null ids, texts and sources, empty and very long texts, repeated rows, and columns named like results."""
    rows = [
        (1, "plain text with a few words", "en", "a"),
        (1, "plain text with a few words", "en", "a"),
        (None, "a text without an id", None, None),
        (3, None, "en", "a"),
        (None, None, None, None),
        (4, "", "de", "b"),
        (5, " \n\t ", "de", "b"),
        (6, "!!! ???", None, "b"),
        (7, " ".join(words(7, 40_000)), "fr", "a"),
        (8, "x" * 200_000, "fr", "a"),
        (9, "é中🎉 <|endoftext|> it's  done\r\n", "fr", None),
        *[(100 + i, t, "en", "a") for i, t in enumerate(texts)],
    ]
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "s", 1, "r", "r") for i, t, lang, s in rows], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
