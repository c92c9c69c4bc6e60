"""Column expressions: event-time parsing and version-1 UUID time codec.

All of them are built from Spark's native functions, so they run inside
whole-stage code generation with no Python in the row path.
"""

from hirefunnel.functions.timeparse import (
    WALLCLOCK_PATTERN,
    event_date,
    event_hour,
    format_seconds,
    parse_event_time,
)
from hirefunnel.functions.uuidtime import (
    V1_UUID_PATTERN,
    is_v1_uuid,
    packed_key,
    unpacked_key,
    uuid_v1_micros,
    uuid_v1_text,
    uuid_v1_time,
    v1_uuid_from_micros,
)

__all__ = [
    "WALLCLOCK_PATTERN",
    "V1_UUID_PATTERN",
    "event_date",
    "event_hour",
    "format_seconds",
    "is_v1_uuid",
    "packed_key",
    "parse_event_time",
    "unpacked_key",
    "uuid_v1_micros",
    "uuid_v1_text",
    "uuid_v1_time",
    "v1_uuid_from_micros",
]
