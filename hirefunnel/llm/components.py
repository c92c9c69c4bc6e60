"""Connected components of a large graph, with every step a Spark join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.llm.common import compact


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or other) neighbours to the smallest node beside it.

    ``edges`` has each pair once, with ``a`` > ``b``. The minimum is aggregated
    before it is joined back, so a node with very many neighbours is never
    gathered in one place.
    """
    # Both directions come from one row, not a union, so that a small graph stays in its partition.
    each = lambda df, *rows: df.select(F.explode(F.array(*rows)).alias("e")).select("e.*")
    pair = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    pairs = each(edges, pair("a", "b"), pair("b", "a")) if larger else edges
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    if larger:
        least = least.select("a", F.least("a", "least").alias("least"))
        tied = pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = each(pairs.join(least, "a"), pair("b", "least"), pair("a", "least"))
    return tied.where("a > b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node with a smaller one.

    ``edges`` has columns ``a`` and ``b`` of any ordered type. Alternating both
    kinds of stars halves the distances to the smallest nodes until every node
    hangs on its component's smallest.
    """
    edges = compact(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    digest = lambda df: df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    before = digest(edges)
    while True:
        edges = compact(star(star(edges, larger=True), larger=False))
        after = digest(edges)
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
