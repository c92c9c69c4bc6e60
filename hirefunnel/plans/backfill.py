"""Event times from version-1 UUIDs: decode, repair, and rewrite the whole log safely."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirefunnel.functions import is_v1_uuid, parse_event_time, uuid_v1_text, uuid_v1_time
from hirefunnel.schema import TRACKING_COLUMNS


def event_time_from_uuid(tracking: DataFrame) -> DataFrame:
    """Each row's ``create_time`` with the time its version-1 UUID carries, as a timestamp and as text."""
    return tracking.select(
        "create_time",
        uuid_v1_time("create_time").alias("uuid_time"),
        uuid_v1_text("create_time").alias("uuid_ts"),
    )


def backfill_event_time(tracking: DataFrame) -> DataFrame:
    """Every row with ``ts`` rewritten from its version-1 UUID; other rows keep their ``ts``."""
    ts = F.when(is_v1_uuid("create_time"), uuid_v1_text("create_time")).otherwise(F.col("ts"))
    return tracking.select(*[ts.alias(c) if c == "ts" else F.col(c) for c in TRACKING_COLUMNS])


def fill_missing_event_time(tracking: DataFrame) -> DataFrame:
    """Only rows with a missing or unreadable ``ts`` and a version-1 UUID take the UUID's time.

    Every other ``ts`` is kept byte for byte; ``repaired`` marks changed rows.
    """
    broken = parse_event_time("ts").isNull() & F.coalesce(is_v1_uuid("create_time"), F.lit(False))
    ts = F.when(broken, uuid_v1_text("create_time")).otherwise(F.col("ts"))
    cols = [ts.alias(c) if c == "ts" else F.col(c) for c in TRACKING_COLUMNS]
    return tracking.select(*cols, broken.alias("repaired"))
