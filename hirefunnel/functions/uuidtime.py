"""Time-based (version 1) UUIDs: decode the time they carry, and build them.

A version-1 UUID holds a 60-bit count of 100 ns ticks since 1582-10-15 00:00
UTC, split into ``time_low`` (hex characters 1-8), ``time_mid`` (10-13) and
the low 12 bits of ``time_hi_and_version`` (16-18, after the version digit at
15). Reassembling ``time_hi + time_mid + time_low`` as hex gives the count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirefunnel.functions.timeparse import format_seconds

# Canonical 8-4-4-4-12 hex, either case, version 1, RFC 4122 variant.
V1_UUID_PATTERN = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"
)
# 100 ns ticks between the Gregorian epoch (1582-10-15) and the Unix epoch.
GREGORIAN_TO_UNIX_TICKS = 122192928000000000
TICKS_PER_MICRO = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_v1_uuid(create_time) -> Column:
    """True when the text is a canonical version-1 UUID; NULL input gives NULL."""
    return _col(create_time).rlike(V1_UUID_PATTERN)


def uuid_v1_micros(create_time) -> Column:
    """Unix microseconds carried by a version-1 UUID, truncated; NULL otherwise.

    The tick count exceeds 2^53, so the arithmetic stays in 64-bit integers
    (``conv`` to decimal text, then ``bigint``), never through a double.
    """
    c = _col(create_time)
    hex_ticks = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    ticks = F.conv(hex_ticks, 16, 10).cast("bigint") - F.lit(GREGORIAN_TO_UNIX_TICKS)
    # Floor division, so times before 1970 also truncate toward the earlier microsecond.
    micros = F.call_function("div", ticks - F.pmod(ticks, F.lit(TICKS_PER_MICRO)), F.lit(TICKS_PER_MICRO))
    return F.when(is_v1_uuid(c), micros)


def uuid_v1_time(create_time) -> Column:
    """Timestamp carried by a version-1 UUID, to the microsecond; NULL otherwise."""
    return F.timestamp_micros(uuid_v1_micros(create_time))


def uuid_v1_text(create_time) -> Column:
    """The UUID's time as ``yyyy-MM-dd HH:mm:ss``, truncated to the second; NULL otherwise."""
    return format_seconds(uuid_v1_time(create_time))


def v1_uuid_from_micros(micros, clock_seq, node) -> Column:
    """A version-1 UUID for Unix microseconds, a 14-bit clock sequence and a 48-bit node.

    Distinct (clock_seq, node) pairs give distinct UUIDs for the same instant.
    """
    ticks = _col(micros) * F.lit(TICKS_PER_MICRO) + F.lit(GREGORIAN_TO_UNIX_TICKS)
    time_low = F.pmod(ticks, F.lit(1 << 32))
    time_mid = F.pmod(F.shiftright(ticks, 32), F.lit(1 << 16))
    time_hi = F.pmod(F.shiftright(ticks, 48), F.lit(1 << 12))
    seq = F.lit(0x8000) + F.pmod(_col(clock_seq), F.lit(1 << 14))
    node48 = F.pmod(_col(node), F.lit(1 << 48))
    return F.format_string("%08x-%04x-1%03x-%04x-%012x", time_low, time_mid, time_hi, seq, node48)


# Lower-case 8-4-4-4-12 hex of any version: text that its 16 bytes give back exactly.
PLAIN_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_IS_UUID, _IS_TEXT = bytearray(b"\x01"), bytearray(b"\x00")


def packed_key(text) -> Column:
    """An event key in fewer bytes: a plain UUID as 17 bytes, any other text as it is after a marking byte.

    Different texts give different keys; :func:`unpacked_key` gives the text back.
    """
    c = _col(text)
    as_uuid = F.concat(F.lit(_IS_UUID), F.unhex(F.replace(c, F.lit("-"), F.lit(""))))
    return F.when(c.rlike(PLAIN_UUID_PATTERN), as_uuid).otherwise(F.concat(F.lit(_IS_TEXT), c.cast("binary")))


def unpacked_key(key) -> Column:
    """The text that :func:`packed_key` made ``key`` from."""
    k = _col(key)
    digits = F.lower(F.hex(F.substring(k, 2, 16)))
    groups = [F.substring(digits, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    text = F.substring(k, 2, 2**31 - 1).cast("string")
    return F.when(F.substring(k, 1, 1) == F.lit(_IS_UUID), F.concat_ws("-", *groups)).otherwise(text)
