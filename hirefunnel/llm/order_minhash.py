"""Near-duplicate documents by Order MinHash.

A text is its sequence of ``SHINGLE`` words. Each of ``SKETCHES`` random orders
picks the ``PICKED`` smallest shingles and keeps them in text order. A repeated
shingle takes part with its first, second, fourth, eighth ... occurrence, told
apart by their numbers, so that it can't crowd out the rest of the text. Texts with an equal sketch share those
shingles in the same order, which favours small edit distances over mere
overlap. Short texts have few chances of an equal sketch, so those of up to
``SHORT`` distinct shingles also meet by single shingles, which misses no pair
of them. Texts that meet are then aligned within the band that the wanted similarity
leaves: shingles in common, in order, over all shingles of both, at least
``SIMILARITY``. The same must hold of the distinct shingles, whatever their
order, so that one phrase said hundreds of times does not make two texts alike.

Exact copies are one text from the start. In a first sweep, the texts of each
sketch are aligned with the one that has most company in all its sketches: in a
large group of copies that is a copy close to the original, so nearly the whole
group becomes one class. After that, every two texts of different classes are
compared where a sketch has up to ``FEW_TEXTS`` texts. In larger sketches each
class meets a few leaders, new ones with every sweep, until a sweep finds no
further link. The texts of sketches that are still divided then meet by their
rarest shingles, which any two similar texts share, so that a passage common to
very many texts hides no link. No group is gathered in one task.

Defined cases: case, punctuation and spacing don't matter; texts without a word
are equal only if they are identical; a null text is in a class of its own; a
text of fewer than ``SHINGLE`` words has one shingle; a class is named by its
smallest document id, which is null if no member has an id.
"""

import hashlib
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirefunnel.llm.common import compact, durable, map_batches, stored
from hirefunnel.llm.components import connected
from hirefunnel.operators.joins import join_lookup
from hirefunnel.sources.session import new_run_dir

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
PICKED = 4
SHORT = 40
FEW_TEXTS = 128  # of one sketch, which are all compared with each other
LEADERS = 16  # texts of a larger sketch that its classes meet in one sweep
PROFILE_LONGS = 8  # 64 bits each, which tell most pairs of different texts apart without their words
FINE_LONGS = 32  # of the profiles for texts that meet by their rarest shingles
COUNTERS = 1 << 18  # that tell rare shingles from common ones
PAIRS_AT_ONCE = 2000  # texts to align in one task
ORDERED_VALUES = 500_000  # numbers held at once while a long text is sketched
NOT_WORDS = re.compile(r"[\W_]+")
FACTORS = np.random.default_rng(6).integers(1, 2**63, SKETCHES, dtype=np.uint64) * 2 + 1
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number with well-spread bits
SKETCHED = "doc_id long, digest string, text_key binary, sketches array<long>, profile struct<length: long, distinct: long, bits: array<long>>, words binary"


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return (x ^ (x >> np.uint64(29))) * MIX


def shingles(words: np.ndarray) -> np.ndarray:
    """64-bit numbers of all runs of ``SHINGLE`` words; of the whole text if it is shorter."""
    words = words.astype(np.uint64)
    width = min(SHINGLE, len(words))
    total = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        total = total * MIX + scramble(words[i : len(words) - width + 1 + i])
    return scramble(total)


def n_decisive(n_distinct: int) -> int:
    """How many of a text's distinct shingles, the first in any order common to all texts, include one of every similar text."""
    return int(n_distinct * (1 - SIMILARITY) + 1e-6) + 1


def n_leading(n_distinct: int) -> int:
    """How many of those include one that a similar text with at least as many distinct shingles has among its decisive ones."""
    return int(n_distinct * (1 - 2 * SIMILARITY / (1 + SIMILARITY)) + 1e-6) + 1


def order_sketches(sequence: np.ndarray) -> list[int]:
    """One number per random order: the smallest shingles as they follow each other in the text.

    A short text has one more for each of its decisive shingles.
    Texts with fewer than ``PICKED`` shingles have none: to be similar enough
    they would have to be equal.
    """
    if len(sequence) < PICKED:
        return []
    labelled = scramble(sequence)  # as first occurrences are labelled in texts with repeats
    distinct = np.unique(sequence)
    single = scramble(distinct[: n_decisive(len(distinct))]) if len(distinct) <= SHORT else distinct[:0]
    if len(distinct) < len(sequence):
        order = np.argsort(sequence, kind="stable")
        ranked = sequence[order]
        fresh = np.r_[True, ranked[1:] != ranked[:-1]]
        number = np.empty(len(ranked), np.uint64)
        number[order] = np.arange(len(ranked)) - np.maximum.accumulate(np.where(fresh, np.arange(len(ranked)), 0))
        labelled = scramble(sequence + number * MIX)
        doubled = number & (number + np.uint64(1)) == 0
        if doubled.sum() >= PICKED:
            labelled, sequence = labelled[doubled], sequence[doubled]
    at_once = max(1, ORDERED_VALUES // len(labelled))
    picked = []
    for i in range(0, SKETCHES, at_once):
        values = labelled * FACTORS[i : i + at_once, None]
        values ^= values >> np.uint64(31)
        values *= MIX
        picked.append(np.argpartition(values, PICKED - 1, axis=1)[:, :PICKED])
    in_order = sequence[np.sort(np.concatenate(picked), axis=1)]
    keys = np.arange(SKETCHES, dtype=np.uint64)
    for column in in_order.T:
        keys = scramble(keys + column)
    return np.r_[keys, single].astype(np.int64).tolist()


def shingle_profile(sequence: np.ndarray, longs: int = PROFILE_LONGS) -> dict:
    """The number of shingles and of distinct ones, and a bit set for each of them."""
    bits = np.zeros(64 * longs, np.uint8)
    bits[sequence % np.uint64(len(bits))] = 1
    return {"length": len(sequence), "distinct": len(np.unique(sequence)), "bits": np.packbits(bits).view(np.int64).tolist()}


def may_be_similar(x: Column, y: Column, wanted: float = SIMILARITY, longs: int = PROFILE_LONGS) -> Column:
    """False only if the profiles ``x`` and ``y`` prove their texts less similar than ``wanted``.

    Each bit that only one text has stands for a distinct shingle that the other lacks.
    """
    lacking = lambda a, b: sum(F.bit_count(a["bits"][i].bitwiseAND(F.bitwise_not(b["bits"][i]))) for i in range(longs))
    enough = lambda a, b, size: F.least(x[size] - a, y[size] - b) * (1 + wanted) >= (x[size] + y[size]) * wanted - 1e-6
    alone = lacking(x, y), lacking(y, x)
    return enough(*alone, "length") & enough(*alone, "distinct")


def sketch_documents(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """Per document with a text: a key equal for equal word sequences, the sketches, the profile, and the words as 32-bit numbers.

    ``digest`` is that of the text as it stands.
    """

    def sketch(text: str) -> tuple[bytes, list[int], dict | None, bytes]:
        data = NOT_WORDS.sub(" ", text.lower()).strip().encode("utf-8", "replace")
        if not data:
            return hashlib.md5(b"\0" + text.encode("utf-8", "replace")).digest(), [], None, b""
        words = np.fromiter(map(crc32, data.split()), np.uint32)
        with np.errstate(over="ignore"):
            sequence = shingles(words)
            return hashlib.md5(data).digest(), order_sketches(sequence), shingle_profile(sequence), words.tobytes()

    def per_batch(rows: dict) -> dict:
        keys, sketches, profiles, words = zip(*map(sketch, rows["text"])) if rows["text"] else ((), (), (), ())
        return {"doc_id": rows["doc_id"], "digest": rows["digest"], "text_key": keys, "sketches": sketches, "profile": profiles, "words": words}

    text = F.col(text_col)
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.md5(text).alias("digest"), text.alias("text")).where("text IS NOT NULL")
    return map_batches(narrow, lambda: per_batch, SKETCHED)


def common_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence whose matches lie at most ``band`` places apart.

    A whole row of the alignment table is one long integer: its zero bits are
    the places where the common length grows.
    """
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    near = (1 << 2 * band + 1) - 1
    row = full
    for j, x in enumerate(b.tolist()):
        if x in places:
            match = places[x] & (near << j - band if j >= band else near >> band - j)
            both = row & match
            row = (row + both | row - both) & full
    return len(a) - row.bit_count()


def similarity(a: bytes, b: bytes, wanted: float = SIMILARITY) -> float:
    """Shingles in common, in order, over all shingles of both texts; 0 if surely below ``wanted``."""
    with np.errstate(over="ignore"):
        x, y = shingles(np.frombuffer(a, np.uint32)), shingles(np.frombuffer(b, np.uint32))
    total = len(x) + len(y)
    if min(len(x), len(y)) < wanted * max(len(x), len(y)):
        return 0.0
    own_x, own_y = np.unique(x), np.unique(y)
    shared = len(np.intersect1d(own_x, own_y, assume_unique=True))
    if shared < wanted * (len(own_x) + len(own_y) - shared):
        return 0.0
    head = int(np.argmin(np.r_[x[: len(y)] == y[: len(x)], False]))
    x, y = x[head:], y[head:]
    tail = int(np.argmin(np.r_[x[::-1][: len(y)] == y[::-1][: len(x)], False]))
    x, y = x[: len(x) - tail], y[: len(y) - tail]
    # Similar texts differ by so many shingles at most, which bounds any shift.
    band = int(total * (1 - wanted) / (1 + wanted)) + 1
    common = head + tail + (common_in_order(x, y, band) if len(x) and len(y) else 0)
    return common / (total - common)


def aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The classes ``a`` and ``b`` of each pair whose texts are similar enough.

    Both sides' words are looked up where they lie and meet by pair, so a text
    in very many pairs is spread over all tasks.
    """
    words = lambda side: texts.select(F.col("text_key").alias(side), F.col("words").alias(f"words_{side}"))
    left, right = join_lookup(words("a"), pairs, "a", how="inner"), join_lookup(words("b"), pairs.select("a", "b"), "b", how="inner")
    both = left.join(right, ["a", "b"]).coalesce(pairs.count() // PAIRS_AT_ONCE + 1)

    def per_batch(rows: dict) -> dict:
        every = zip(rows["class_a"], rows["class_b"], rows["words_a"], rows["words_b"])
        hits = [(a, b) for a, b, x, y in every if similarity(x, y) >= SIMILARITY]
        return {"a": [h[0] for h in hits], "b": [h[1] for h in hits]}

    return map_batches(both, lambda: per_batch, "a binary, b binary")


def link_similar(sketched: DataFrame) -> DataFrame:
    """``text_key`` and ``class_key`` of the texts that share a sketch with another text."""
    sketches = sketched.groupBy("text_key").agg(F.any_value("sketches").alias("sketches"))
    sketches = sketches.select("text_key", F.explode("sketches").alias("sketch"))
    shared = sketches.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    members = compact(join_lookup(sketches, shared, "sketch", how="inner"))
    company = members.groupBy("text_key").agg(F.sum("n").alias("company"))
    alike = join_lookup(sketched.select("text_key", "profile", "words"), company, "text_key", how="inner")
    texts = stored(alike.groupBy("text_key").agg(*[F.any_value(c).alias(c) for c in ("company", "profile", "words")]))
    members = compact(members.join(texts.drop("words"), "text_key").withColumn("class_key", F.col("text_key")))
    classes = compact(texts.select("text_key", F.col("text_key").alias("class_key")))
    sweep = 0
    while True:
        if sweep == 0:
            pairs = leader_pairs(members, sweep, 1)
        elif sweep == 1:
            pairs = all_pairs(members.where(F.col("n") <= FEW_TEXTS)).union(leader_pairs(members.where(F.col("n") > FEW_TEXTS), sweep, LEADERS)).distinct()
        else:
            pairs = leader_pairs(members, sweep, LEADERS)
        links = compact(aligned(compact(pairs), texts))
        ended = sweep > 0 and links.isEmpty()
        if sweep:
            members = members.where(F.col("n") > FEW_TEXTS)
        if not ended:
            merged = connected(links)
            classes, members = compact(merge_classes(classes, merged)), merge_classes(members, merged)
        apart = members.groupBy("sketch").agg(F.min("class_key").alias("low"), F.max("class_key").alias("high")).where("low < high").select("sketch")
        members = compact(join_lookup(members, apart, "sketch", how="left_semi"))
        if members.isEmpty():
            return classes
        if ended:
            break
        sweep += 1
    divided = members.groupBy("text_key").agg(F.any_value("class_key").alias("class_key"))
    pairs = rare_pairs(compact(join_lookup(texts.select("text_key", "words"), divided, "text_key", how="inner")))
    return compact(merge_classes(classes, connected(aligned(compact(pairs), texts))))


def merge_classes(df: DataFrame, merged: DataFrame) -> DataFrame:
    """``df`` with the ``class_key`` that each class has after the links behind ``merged``."""
    roots = merged.select(F.col("node").alias("class_key"), "root")
    return join_lookup(df, roots, "class_key").withColumn("class_key", F.coalesce("root", "class_key")).drop("root")


def in_key_order(x: Column, y: Column) -> list[Column]:
    """The texts ``a`` and ``b`` of a pair and their classes, the smaller text first."""
    first = x["text_key"] < y["text_key"]
    smaller = lambda field: F.when(first, x[field]).otherwise(y[field])
    larger = lambda field: F.when(first, y[field]).otherwise(x[field])
    return [smaller("text_key").alias("a"), larger("text_key").alias("b"), smaller("class_key").alias("class_a"), larger("class_key").alias("class_b")]


def all_pairs(members: DataFrame) -> DataFrame:
    """Every two texts of one sketch that are of different classes and may be similar."""
    text = F.struct("text_key", "class_key", "profile")
    x, y = members.select("sketch", text.alias("x")), members.select("sketch", text.alias("y"))
    differ = (F.col("x.text_key") < F.col("y.text_key")) & (F.col("x.class_key") != F.col("y.class_key"))
    met = x.join(y.withColumnRenamed("sketch", "other"), (F.col("sketch") == F.col("other")) & differ & may_be_similar(F.col("x.profile"), F.col("y.profile")))
    return met.select(*in_key_order(F.col("x"), F.col("y"))).distinct()


def leader_pairs(members: DataFrame, sweep: int, n_leaders: int) -> DataFrame:
    """Texts ``a`` and ``b`` of different classes to align in this sweep, with their classes.

    Of every sketch, each class sends one text to meet the sketch's leaders, so
    a class grown large costs no more than a single text. One leader is the text
    with most company; the others are drawn anew for each sweep, as are the texts
    that classes send from the third sweep on. Pairs whose profiles rule them out
    are left out.
    """
    chance = lambda i, *keys: F.xxhash64(F.lit(sweep * LEADERS + i), *keys)
    text = F.struct("text_key", "class_key", "company", "profile")
    own_order = F.struct(-F.col("company"), "text_key") if sweep < 2 else chance(0, "text_key")
    orders = [F.struct(-F.col("text.company"), "text.text_key"), *(chance(i, "class_key") for i in range(1, n_leaders))]
    sent = members.groupBy("sketch", "class_key").agg(F.min_by(text, own_order).alias("text"))
    leaders = sent.groupBy("sketch").agg(F.array_distinct(F.array(*[F.min_by("text", order) for order in orders])).alias("leaders"))
    worth_it = lambda leader: (F.col("text.class_key") != leader["class_key"]) & may_be_similar(F.col("text.profile"), leader["profile"])
    met = sent.join(leaders, "sketch").select("text", F.explode(F.filter("leaders", worth_it)).alias("leader"))
    return met.select(*in_key_order(F.col("text"), F.col("leader"))).distinct()


def rare_pairs(texts: DataFrame) -> DataFrame:
    """Every two of ``texts`` that are of different classes and may be similar, with their classes.

    With the distinct shingles of all texts in one order, the first that two
    similar texts share has most of either text behind it, so only the first
    fifth or so of each text can hold it, and only the first ninth of the one with
    fewer shingles. Rare shingles come first, by counters that several shingles
    may use: that makes some look more common, which costs time but no pair. So
    texts made from one template, each with over a ninth of its own, don't meet
    by the template. Of each shingle's texts, those of its largest class don't
    meet each other. Profiles are looked up for the pairs that remain.
    """

    def own_shingles(words: bytes) -> np.ndarray:
        with np.errstate(over="ignore"):
            return shingles(np.frombuffer(words, np.uint32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for words in batch["words"].to_pylist():
                total[np.unique(own_shingles(words) % np.uint64(COUNTERS)).astype(np.int64)] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": used, "n": total[used]})

    counted = texts.select("words").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counted["counter"].to_numpy()] = counted["n"].to_numpy()

    def rarest(words: bytes) -> tuple[list[int], int, int, dict]:
        sequence = own_shingles(words)
        distinct = np.unique(sequence)
        order = np.lexsort((distinct, common[distinct % np.uint64(COUNTERS)]))[: n_decisive(len(distinct))]
        return distinct[order].astype(np.int64).tolist(), n_leading(len(distinct)), len(distinct), shingle_profile(sequence, FINE_LONGS)

    def per_batch(rows: dict) -> dict:
        columns = zip(*map(rarest, rows["words"])) if rows["words"] else ((), (), (), ())
        return {"text_key": rows["text_key"], "class_key": rows["class_key"], **dict(zip(("rarest", "leading", "size", "profile"), columns))}

    kind = "text_key binary, class_key binary, rarest array<long>, leading int, size long, profile struct<length: long, distinct: long, bits: array<long>>"
    sized = stored(map_batches(texts, lambda: per_batch, kind))
    held = compact(sized.select("text_key", "class_key", "leading", "size", F.posexplode("rarest").alias("place", "shingle")))
    met = compact(shingle_pairs(held))
    profiles = lambda side: sized.select(F.col("text_key").alias(side), F.col("profile").alias(f"profile_{side}"))
    alike = join_lookup(join_lookup(met, profiles("a"), "a"), profiles("b"), "b")
    return alike.where(may_be_similar(F.col("profile_a"), F.col("profile_b"), longs=FINE_LONGS)).select(met.columns)


def shingle_pairs(held: DataFrame) -> DataFrame:
    """Pairs of texts of different classes that share a shingle where similar texts would.

    ``held`` has a row for each text and decisive shingle, with its ``place`` among them.
    """
    by_class = held.groupBy("shingle", "class_key").agg(F.count("*").alias("n"))
    largest = by_class.groupBy("shingle").agg(F.max_by("class_key", F.struct("n", "class_key")).alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    held = compact(join_lookup(held, largest.drop("classes"), "shingle", how="inner"))
    text = F.struct("size", "text_key", "class_key", "place")
    others = F.col("class_key") != F.col("largest")
    smaller = held.where(F.col("place") < F.col("leading")).select("shingle", text.alias("x"), others.alias("x_other"))
    larger = held.select(F.col("shingle").alias("other"), text.alias("y"), others.alias("y_other"))
    in_order = F.struct("x.size", "x.text_key") < F.struct("y.size", "y.text_key")
    behind = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    enough = behind * (1 + SIMILARITY) >= (F.col("x.size") + F.col("y.size")) * SIMILARITY - 1e-6
    meet = lambda x, y: x.join(y, (F.col("shingle") == F.col("other")) & in_order & (F.col("x.class_key") != F.col("y.class_key")) & enough)
    met = meet(smaller.where("x_other"), larger).union(meet(smaller.where("NOT x_other"), larger.where("y_other")))
    return met.select(*in_key_order(F.col("x"), F.col("y"))).distinct()


def classify_texts(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """``doc_id``, ``digest`` and ``class_key`` of every document with a text."""
    spark: SparkSession = docs.sparkSession
    folder = new_run_dir(spark, "order-minhash")
    sketch_documents(docs, id_col, text_col).write.parquet(folder)
    sketched = spark.read.schema(SKETCHED).parquet(folder)
    classes = link_similar(sketched)
    named = sketched.select("doc_id", "digest", "text_key")
    return join_lookup(named, classes, "text_key").select("doc_id", "digest", F.coalesce("class_key", "text_key").alias("class_key"))


def duplicate_classes(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """Every document's ``doc_id`` and ``class_id``, the smallest document id of its class."""
    named = classify_texts(docs, id_col, text_col)
    smallest = named.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    own = docs.where(F.col(text_col).isNull()).select(F.col(id_col).cast("long").alias("doc_id"))
    return named.join(smallest, "class_key").select("doc_id", "class_id").union(own.select("doc_id", F.col("doc_id").alias("class_id")))


def keep_one_per_class(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """``docs`` with one row of each class, that with the smallest id; rows without a text all stay."""
    named = classify_texts(docs, id_col, text_col)
    row = F.struct("doc_id", "digest")
    kept = durable(
        named.groupBy("class_key", "doc_id", "digest").agg(F.count("*").alias("n")).groupBy("class_key").agg(F.min(F.struct(row.alias("row"), "n")).alias("one")).select("one.*")
    )
    keyed = docs.where(F.col(text_col).isNotNull()).select(F.struct("*").alias("doc"), F.struct(F.col(id_col).cast("long").alias("doc_id"), F.md5(text_col).alias("digest")).alias("row"))
    chosen = join_lookup(keyed, kept.select("row"), "row", how="left_semi")
    if not kept.where("n > 1").isEmpty():
        chosen = chosen.dropDuplicates(["row"])
    return chosen.select("doc.*").union(docs.where(F.col(text_col).isNull()))
