"""Language identification by compression.

Each language has a dictionary of sample text. A document is compressed with
every dictionary and gets the language whose dictionary leaves the fewest bytes.
Long texts are compressed in blocks, so that a document's own earlier text never
outweighs the dictionary. Where the two best sizes lie closer than
``MIN_MARGIN``, the guess is marked as not ``confident``.

The dictionaries take ``DICTIONARY_DOCS`` labelled documents a language, whole
texts. Everything else covers all data.

Defined cases: a null text, or one without a letter, is ``und`` with score 0; so
is every text when nothing is labelled. Ties go to the language first in
alphabetical order. Repeated rows are returned as often as they occur.
"""

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirefunnel.llm.common import crc_remainder, map_batches

UNDETERMINED = "und"
DICTIONARY_DOCS = 40
BLOCK_BYTES = 4096
LEVEL = 3
MIN_MARGIN = 0.02
LETTER = regex.compile(r"\p{L}")
NOT_IN_WORDS = regex.compile(r"[^\p{L}\p{M}]+")  # marks are parts of letters in many scripts
PREDICTED = "doc_id long, lang_pred string, score double, confident boolean"


def letters_only(text: str) -> bytes:
    """Lower-case words with single spaces: what tells languages apart. Nothing for a text without a letter."""
    return b"" if not LETTER.search(text) else NOT_IN_WORDS.sub(" ", text.lower()).strip().encode("utf-8", "replace")


def learn_dictionaries(labelled: DataFrame, id_col="doc_id", text_col="text", lang_col="lang") -> dict[str, bytes]:
    """Sample text per language, from the documents first in a fixed random order of ids."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id", "text"))
    rows = (
        labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
        .where("lang IS NOT NULL AND text IS NOT NULL")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= DICTIONARY_DOCS)
        .orderBy("lang", "place")
        .collect()
    )
    samples: dict[str, list[bytes]] = {}
    for row in rows:
        samples.setdefault(row["lang"], []).append(letters_only(row["text"]))
    return {lang: b" ".join(found) for lang, found in samples.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col="doc_id", text_col="text") -> DataFrame:
    """Per document: the best language, the chance it has over the others, and whether the margin is clear."""

    def start():
        kinds = sorted(dictionaries)
        compressors = [
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(dictionaries[k], dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for k in kinds
        ]

        def predict(text: str | None) -> tuple[str, float, bool]:
            data = letters_only(text or "")
            if not data or not kinds:
                return UNDETERMINED, 0.0, False
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
            best = min(sizes)
            # Each byte saved per hundred makes a language e times likelier.
            weights = [2.718281828 ** (-100 * (s - best) / len(data)) for s in sizes]
            others = sorted(sizes)[1:] or [best + len(data)]
            return kinds[sizes.index(best)], 1 / sum(weights), (others[0] - best) / len(data) >= MIN_MARGIN

        def per_batch(rows: dict) -> dict:
            found = [predict(t) for t in rows["text"]]
            return {"doc_id": rows["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found], "confident": [f[2] for f in found]}

        return per_batch

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(narrow, start, PREDICTED)


def identify_held_out(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the labelled documents; predict all, marking the held-out quarter."""
    remainder = crc_remainder(F.col("doc_id"), 4)
    predicted = identify_languages(docs, learn_dictionaries(docs.where(remainder != 2)))
    held_out = F.coalesce(remainder == 2, F.lit(False)).alias("held_out")
    return predicted.select("doc_id", held_out, "lang_pred", "score", "confident")
