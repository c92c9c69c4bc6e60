"""Reading a table in parallel slices split on a numeric column.

A JDBC source splits natively (``partitionColumn``, ``lowerBound``,
``upperBound``, ``numPartitions``). Any other table gets one filtered scan per
slice, which Parquet prunes by row-group statistics, so no row is shuffled. The
slices hold about equally many rows however the column's values are spread, and
a scan of a slice is itself split over tasks, also where one value fills it.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_points(df: DataFrame, column: str, lower: int | None, upper: int | None, slices: int) -> list:
    """Where to split ``column`` so that its rows in ``[lower, upper)`` fall into ``slices`` about equal parts.

    One narrow aggregate; fewer points come back where single values are frequent.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    value = F.col(column)
    if lower is not None:
        df = df.where(value >= lower)
    if upper is not None:
        df = df.where(value < upper)
    shares = [i / slices for i in range(1, slices)]
    found = df.agg(F.percentile_approx(value, shares)).first()[0] if shares else None
    return sorted(set(found or []))


def slice_conditions(column: str, points: list) -> list:
    """One filter per slice, each up to and with its point; together they cover every value, NULL included, exactly once."""
    value = F.col(column)
    if not points:
        return [F.lit(True)]
    between = [(value > low) & (value <= high) for low, high in zip(points, points[1:])]
    return [(value <= points[0]) | value.isNull(), *between, value > points[-1]]


def sliced_scan(df: DataFrame, column: str, lower: int | None = None, upper: int | None = None, slices: int = 8) -> DataFrame:
    """Every row of ``df`` once, in parallel filtered scans by ranges of ``column``.

    The bounds only decide where slices split: rows below them land in the first
    slice, rows above in the last, and NULLs in the first.
    """
    points = split_points(df, column, lower, upper, slices)
    return reduce(DataFrame.unionAll, [df.where(part) for part in slice_conditions(column, points)])


def jdbc_sliced_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    slices: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A JDBC table or subquery read as ``slices`` parallel range queries by the database."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=slices,
        properties=properties or {},
    )


def jdbc_query(spark: SparkSession, url: str, query: str, **options) -> DataFrame:
    """The result of a query run by the database, e.g. the job lookup's four columns."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**options).load()


def jdbc_append(df: DataFrame, url: str, table: str, **options) -> None:
    """Append rows to a database table."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**options).mode(
        "append"
    ).save()
