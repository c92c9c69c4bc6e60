"""Preparing log rows for the funnel: projection, slicing, filters, defaults, dedup.

The counted events (:func:`counted_events`) are what every funnel job reads:
each logged event once, with a parsable time, a job and one of the four
funnel types, its missing ids defaulted to 0 and a click's missing bid to 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirefunnel.functions import event_date, event_hour, packed_key, parse_event_time, unpacked_key
from hirefunnel.schema import CLICK, DEFAULTED_IDS, EVENT_TYPES, TRACKING_COLUMNS

EVENT_COLUMNS = ["ts", "job_id", "custom_track", "bid", "campaign_id", "group_id", "publisher_id"]
CLEAN_COLUMNS = [
    "create_time",
    "event_time",
    "job_id",
    "custom_track",
    "bid",
    "campaign_id",
    "group_id",
    "publisher_id",
]


def project_event_columns(tracking: DataFrame) -> DataFrame:
    """The seven columns the funnel uses, values and types as stored."""
    return tracking.select(*EVENT_COLUMNS)


def events_since(tracking: DataFrame, mark) -> DataFrame:
    """Rows whose parsed ``ts`` is at or after ``mark``; NULL or unparsable ``ts`` is dropped.

    A parsable time at or after ``mark`` starts with a date text at or after
    the mark's date, so a plain comparison on the stored text is added in
    front: the Parquet scan can prune on it, and the exact check follows.
    """
    mark = F.lit(mark).cast("timestamp")
    on_or_after_day = F.col("ts") >= F.date_format(mark, "yyyy-MM-dd")
    return tracking.where(on_or_after_day & (parse_event_time("ts") >= mark))


def drop_jobless_events(tracking: DataFrame) -> DataFrame:
    """Rows that name a job; unknown job ids are kept."""
    return tracking.where(F.col("job_id").isNotNull())


def filter_event_type(tracking: DataFrame, event_type: str = CLICK) -> DataFrame:
    """Rows of one event type, compared exactly: no case folding, trimming or accents."""
    return tracking.where(F.col("custom_track") == F.lit(event_type))


def default_bid(custom_track: Column, bid: Column) -> Column:
    """A click's missing bid is 0; any other bid stays as given."""
    return F.when((custom_track == F.lit(CLICK)) & bid.isNull(), F.lit(0)).otherwise(bid)


def default_null_ids(tracking: DataFrame) -> DataFrame:
    """Missing job, publisher, campaign and group ids become 0, and a click's missing bid 0."""
    return tracking.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
            if c in ("job_id", *DEFAULTED_IDS)
            else default_bid(F.col("custom_track"), F.col("bid")).alias("bid")
            if c == "bid"
            else F.col(c)
            for c in tracking.columns
        ]
    )


def time_buckets(tracking: DataFrame) -> DataFrame:
    """Each row's ``create_time`` with the date and hour of its parsed ``ts``."""
    t = parse_event_time("ts")
    return tracking.select("create_time", event_date(t).alias("dates"), event_hour(t).alias("hours"))


def with_buckets(events: DataFrame) -> DataFrame:
    """Add ``dates`` and ``hours`` of ``event_time``."""
    return events.withColumn("dates", event_date("event_time")).withColumn(
        "hours", event_hour("event_time")
    )


def dedup_events(tracking: DataFrame) -> DataFrame:
    """One row per distinct ``create_time`` (exact text).

    Rows sharing a ``create_time`` are exact copies, so a distinct over the
    whole row collapses them; it needs no aggregate buffers, which keeps the
    plan a hash aggregate. Rows are dealt out by ``create_time`` first: nearly all
    are distinct, so a task that combined those of its input files would
    hold most of their rows in memory and save little shuffling.
    """
    return tracking.select(*TRACKING_COLUMNS).repartition("create_time").distinct()


def _type_code() -> Column:
    code = F.lit(None).cast("tinyint")
    for i, t in reversed(list(enumerate(EVENT_TYPES))):
        code = F.when(F.col("custom_track") == F.lit(t), F.lit(i).cast("tinyint")).otherwise(code)
    return code


def _type_name(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]), code.cast("int") + 1)


LOT = "lot"
LOT_EVENTS = 1_000_000


def in_lots(rows: DataFrame, date_rows: dict) -> DataFrame:
    """Deal rows out by event date, so that one task holds all events of an hourly bucket, copies included.

    Everything a load does with its events then happens in that task. ``date_rows``
    gives the log rows of each date: one with more than ``LOT_EVENTS`` is split over
    several lots, by bucket. Rows get their lot's number as the column ``lot``.
    """
    day = F.to_date("event_time")
    busy = [d for d, n in date_rows.items() if n > LOT_EVENTS]
    parts = -(-max([1, *date_rows.values()]) // LOT_EVENTS)
    ids = [F.coalesce(c, F.lit(0).cast("bigint")) for c in ("job_id", *DEFAULTED_IDS)]
    part = F.when(day.isin(busy), F.pmod(F.hash(F.hour("event_time"), *ids), F.lit(parts))).otherwise(0) if busy else F.lit(0)
    return rows.withColumn(LOT, F.unix_date(day) * F.lit(parts).cast("bigint") + part).repartition(LOT)


def _day_text(value) -> Column:
    return F.date_format(F.lit(value).cast("timestamp"), "yyyy-MM-dd")


def counted_events(
    tracking: DataFrame,
    types=EVENT_TYPES,
    keep_jobless: bool = False,
    since=None,
    from_date=None,
    to_date=None,
    date_rows: dict | None = None,
) -> DataFrame:
    """The counted events: one row per event, ready for any funnel aggregate.

    Rows are kept when ``custom_track`` is exactly one of ``types``, ``ts``
    parses and ``job_id`` is present (with ``keep_jobless`` a missing job
    becomes 0 instead). Replays collapse on ``create_time``. Missing
    publisher, campaign and group ids become 0; a click's missing bid is 0.

    The type and job filters are pushed into the scan. Filtering before the
    dedup is exact because copies are identical. The event type travels
    through the dedup as a small integer so every aggregate buffer is
    fixed-width and Spark keeps a hash aggregate; the key travels packed. Copies
    are identical, so the smallest value of a column is that of any copy.

    ``since`` (inclusive time) and ``from_date``/``to_date`` (inclusive
    dates) restrict events by ``event_time``. Each adds a comparison on the
    stored text first, which Parquet can prune on: a parsable time on or
    after a day always starts with a date text at or after that day's, and a
    time on or before a day sorts below the next day's date text. For whole
    dates that comparison is exact.

    With ``date_rows``, events come in lots (see :func:`in_lots`), ready for
    hourly buckets without another shuffle.
    """
    types = list(types)
    rows = tracking.where(F.col("custom_track").isin(*types))
    if since is not None:
        rows = rows.where(F.col("ts") >= _day_text(since))
    if from_date is not None:
        rows = rows.where(F.col("ts") >= _day_text(from_date))
    if to_date is not None:
        next_day = F.date_format(F.date_add(F.lit(to_date).cast("date"), 1), "yyyy-MM-dd")
        rows = rows.where(F.col("ts") < next_day)
    if not keep_jobless:
        rows = rows.where(F.col("job_id").isNotNull())
    rows = rows.select(
        packed_key("create_time").alias("key"),
        parse_event_time("ts").alias("event_time"),
        "job_id",
        _type_code().alias("type_code"),
        "bid",
        "campaign_id",
        "group_id",
        "publisher_id",
    ).where(F.col("event_time").isNotNull())
    if since is not None:
        rows = rows.where(F.col("event_time") >= F.lit(since).cast("timestamp"))
    if date_rows is None:
        one = rows.groupBy("key").agg(*[F.min(c).alias(c) for c in rows.columns if c != "key"])
    else:
        one = in_lots(rows, date_rows).distinct()
    zero = F.lit(0).cast("bigint")
    custom_track = _type_name(F.col("type_code"))
    job_id = F.coalesce("job_id", zero) if keep_jobless else F.col("job_id")
    return one.select(
        unpacked_key("key").alias("create_time"),
        "event_time",
        job_id.alias("job_id"),
        custom_track.alias("custom_track"),
        default_bid(custom_track, F.col("bid")).alias("bid"),
        *[F.coalesce(c, zero).alias(c) for c in ("campaign_id", "group_id", "publisher_id")],
        *([] if date_rows is None else [LOT]),
    )
