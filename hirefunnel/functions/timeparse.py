"""Event-time parsing.

The log stores its event time as text. Only ``yyyy-MM-dd HH:mm:ss`` counts,
with ``T`` allowed in place of the space and an optional fraction of a second.
Anything else (empty, ``null``, day-first, impossible dates) parses to NULL.

Times are UTC wall-clock values. Jobs pin ``spark.sql.session.timeZone`` to
UTC (see :func:`hirefunnel.sources.session.use_utc`), so the date and hour of a
parsed time are the ones written in the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, space or T, time, optional fraction.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"

SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(ts) -> Column:
    """Timestamp of a text event time, or NULL when the text is not an accepted form.

    The pattern guard keeps the lenient string cast from accepting other
    shapes (zones, single digits, padding); ``try_cast`` turns impossible
    dates such as month 13 into NULL instead of failing under ANSI mode.
    """
    ts = _col(ts)
    return F.when(ts.rlike(WALLCLOCK_PATTERN), ts.try_cast("timestamp"))


def event_date(event_time) -> Column:
    """Calendar date of a parsed event time."""
    return F.to_date(_col(event_time))


def event_hour(event_time) -> Column:
    """Hour of day, 0-23, of a parsed event time."""
    return F.hour(_col(event_time))


def format_seconds(t) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text, truncated to the second."""
    return F.date_format(_col(t), SECONDS_FORMAT)
