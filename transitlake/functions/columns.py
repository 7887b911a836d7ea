"""Scalar column functions: shift of day, great-circle distance, stamp parsing
and strict text-to-number casts.

Each returns a Column built from Spark built-ins; invalid input gives null
rather than failing the query, which matters under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shift labels and the hour each one starts at; a shift runs to the next start.
SHIFTS = ["Madrugada", "Manhã", "Tarde", "Noite"]
_SHIFT_START_HOURS = [0, 6, 12, 18]

# Whole-text H:M with an hour 0-23 and minute 0-59, one or two digits each.
_TIME_OF_DAY = r"^([01]?\d|2[0-3]):[0-5]?\d\z"

# The poller's stamp, yyyy-MM-dd HH:mm.
_STAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})\z"

# Plain decimal text: optional sign, digits with an optional fraction (no exponent,
# no spaces, no decimal comma).
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
_INTEGER = r"^[+-]?\d+\z"

# A full ISO-8601 instant: date, time and zone.
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_of_day(time_text) -> Column:
    """Shift of an `H:M` feed time: hours [0, 6) Madrugada, [6, 12) Manhã,
    [12, 18) Tarde, [18, 24) Noite. Anything else (null, empty, 24:00, 12:60,
    12:00:00, surrounding space) gives null."""
    t = _col(time_text)
    hour = F.when(t.rlike(_TIME_OF_DAY), F.regexp_extract(t, _TIME_OF_DAY, 1).cast("int"))
    expr = None
    for label, start in reversed(list(zip(SHIFTS, _SHIFT_START_HOURS))):
        cond = hour >= F.lit(start)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    # Built from the latest start backwards, so the first true branch is the shift.
    return expr


def parse_stamp(stamp_text) -> Column:
    """The poller's `yyyy-MM-dd HH:mm` stamp as TIMESTAMP_NTZ; null if unreadable.
    Built from its parts so the result never depends on the session time zone."""
    s = _col(stamp_text)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _STAMP, i).cast("int")

    return F.when(
        s.rlike(_STAMP),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km: 2R·atan2(√a, √(1−a)) with
    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), R = 6371.0 km.
    `a` is capped at 1 so rounding near antipodes cannot make √(1−a) undefined;
    a null coordinate gives null."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def decimal_text_to_double(text) -> Column:
    """Plain decimal text as a double; empty text, a decimal comma or anything
    else gives null."""
    t = _col(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def integer_text_to_long(text) -> Column:
    """Integer text as a bigint; non-integer text or overflow gives null."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def local_stamp(instant, zone: str, pattern: str) -> Column:
    """Format an instant (TIMESTAMP) as wall-clock text in `zone`."""
    wall = F.convert_timezone(F.current_timezone(), F.lit(zone), _col(instant).cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def _json_envelope(text) -> Column:
    """A text as one field of a JSON object, with a hash of itself in the next field."""
    return F.concat(F.lit('{"value":'), _col(text), F.lit(',"end":'), F.xxhash64(_col(text)).cast("string"), F.lit("}"))


def parsed_json(text, kind: T.DataType) -> Column:
    """A text parsed as JSON: `value`, null unless it is of type `kind`, and what `is_json` needs.

    Parsers stop at the end of the first value and don't look at what follows.
    So the text is parsed in an object whose next field has a hash of it: only
    if the text is one JSON value is that hash found."""
    fields = [T.StructField("value", kind), T.StructField("end", T.LongType()), T.StructField("odd", T.StringType())]
    return F.from_json(_json_envelope(text), T.StructType(fields), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "odd"})


def is_json(text, parsed: Column) -> Column:
    """Whether a text that `parsed_json` has parsed is one JSON value and nothing else.

    The parser notes both faulty text and fields of another type than declared,
    and may read on after either, so texts with a note are looked through again."""
    sound = parsed["odd"].isNull() | F.json_object_keys(_json_envelope(text)).isNotNull()
    return F.coalesce((parsed["end"] == F.xxhash64(_col(text))) & sound, F.lit(False))


def day_key(instant, zone: str) -> Column:
    """Landing-folder key of an instant: its local day in `zone` as yyyy_MM_dd."""
    return local_stamp(instant, zone, "yyyy_MM_dd")


def instant_of_local(wall_clock, zone: str) -> Column:
    """The instant (TIMESTAMP) at which a TIMESTAMP_NTZ wall clock in `zone` occurs."""
    w = _col(wall_clock)
    return F.make_timestamp(F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w),
                            F.date_part(F.lit("SECOND"), w), F.lit(zone))


def iso_instant(text) -> Column:
    """ISO-8601 text with a date, a time and a zone (Z means UTC) as a TIMESTAMP; null if any is missing or unreadable."""
    with_seconds = F.regexp_replace(_col(text), r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")      # Spark reads no time without them
    return F.when(_col(text).rlike(_INSTANT), F.coalesce(F.try_to_timestamp(_col(text)), F.try_to_timestamp(with_seconds)))


def ntz_epoch_seconds(wall_clock) -> Column:
    """Seconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, for range frames; exact
    and independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, _col(wall_clock))
