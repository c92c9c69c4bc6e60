"""Size-checked lookup joins.

A lookup side is broadcast only after a count proves it holds at most
``max_rows`` rows; beyond that the join stays a shuffle join, which adaptive
execution can still split on skewed keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast, in rows. Lookups here are a few fixed-width columns,
# so this bounds the broadcast relation to tens of megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def has_at_most(df: DataFrame, n: int) -> bool:
    """True when ``df`` has at most ``n`` rows.

    A plain count is a distributed aggregate: each task counts its own rows
    and only the per-task counts meet. A ``limit(n + 1)`` probe would instead
    pull up to ``n + 1`` rows from every task into one.
    """
    return df.count() <= n


def join_lookup(
    big: DataFrame, lookup: DataFrame, on, how: str = "left", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join ``big`` to ``lookup``, broadcasting the lookup only when its size is proven small."""
    if has_at_most(lookup, max_rows):
        lookup = F.broadcast(lookup)
    return big.join(lookup, on, how)
