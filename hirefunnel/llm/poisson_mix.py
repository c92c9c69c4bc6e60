"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mix over its
share of the corpus. Every document is then repeated a Poisson number of times
with that mean, drawn by inverting the distribution at a number hashed from the
document and a seed, so a rerun gives the same mix. The copies are shuffled
over all partitions.

Defined cases: a null source is a source of its own; a null text counts as a
document; repeated rows draw the same number; a source without a weight leaves
the mix; an empty table gives an empty mix. Input columns are all returned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirefunnel.operators.joins import join_lookup

SMOOTHING = 0.5
PART_MEAN = 8.0  # larger means are drawn as sums, which keeps exp(-mean) well above zero
PART_STEPS = 80  # the chance of more than 80 at a mean of 8 is below 2**-53, the last step of a hashed number


def smoothed_weights(docs: DataFrame, source_col="source", power: float = SMOOTHING) -> DataFrame:
    """Target weight per source: its number of documents to ``power``, so that small sources gain."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col="source", size: float = 1.0) -> DataFrame:
    """``source`` and ``rate``: how often its documents occur on average in a mix ``size`` times the corpus."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n_docs"))
    shares = weights.select(F.col("source").alias("target"), "weight").where("weight > 0")
    both = sizes.join(shares, F.col("source").eqNullSafe(F.col("target")))
    total = both.agg(F.sum("n_docs").alias("n"), F.sum("weight").alias("w")).first()
    return both.select("source", (F.lit(float(total["n"] or 0) * size) * F.col("weight") / F.lit(total["w"] or 1.0) / F.col("n_docs")).alias("rate"))


def uniform(*keys: Column) -> Column:
    """A number from 0 to below 1 hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(2**53))


def poisson(mean: Column, *keys: Column) -> Column:
    """A Poisson number with ``mean``, drawn by inversion at numbers hashed from ``keys``."""
    parts = F.greatest(F.ceil(mean / PART_MEAN), F.lit(1)).cast("int")
    start = lambda part_mean: F.struct(F.lit(0).alias("n"), F.exp(-part_mean).alias("chance"), F.exp(-part_mean).alias("total"))

    def draw(part: Column) -> Column:
        at, part_mean = uniform(*keys, part), mean / parts

        def step(state: Column, i: Column) -> Column:
            chance = state["chance"] * part_mean / i
            return F.struct(
                (state["n"] + F.when(state["total"] <= at, 1).otherwise(0)).alias("n"), chance.alias("chance"), (state["total"] + chance).alias("total")
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(PART_STEPS)), start(part_mean), step, lambda state: state["n"])

    return F.aggregate(F.transform(F.sequence(F.lit(1), parts), draw), F.lit(0), lambda a, b: a + b)


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, size: float = 1.0, id_col="doc_id", text_col="text", source_col="source") -> DataFrame:
    """The mix: all columns of ``docs``, a row per copy, in a random order over all partitions."""
    names = docs.columns
    rates = repetition_rates(docs, weights, source_col, size)
    # A null source can't be joined on, so its name is made a struct.
    rates = rates.select(F.struct(F.col("source").alias("name")).alias("_mix_source"), F.col("rate").alias("_mix_rate"))
    drawn = join_lookup(docs.withColumn("_mix_source", F.struct(F.col(source_col).alias("name"))), rates, "_mix_source", how="inner")
    keys = F.lit(seed), F.col(id_col), F.col(text_col)
    copies = drawn.withColumn("_mix_count", poisson(F.col("_mix_rate"), *keys)).where("_mix_count > 0")
    copies = copies.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_count"))))
    copies = copies.withColumn("_mix_order", F.xxhash64(*keys, F.col("_mix_copy")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartition(partitions, "_mix_order").sortWithinPartitions("_mix_order").select(names)
