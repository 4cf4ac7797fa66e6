"""UTC calendar arithmetic that does not depend on the session time zone.

Days and hours are computed from epoch microseconds, so a job gives the same
UTC buckets whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_MINUTE = 60_000_000


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def _floor_to(ts: Column, unit_us: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(unit_us)).cast("bigint") * F.lit(unit_us))


def utc_hour(ts: Column) -> Column:
    return _floor_to(ts, _US_PER_HOUR)


def utc_minute(ts: Column) -> Column:
    return _floor_to(ts, _US_PER_MINUTE)


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    return micros_between(later, earlier).cast("double") / F.lit(1_000_000.0)


def utc_iso_micros(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffffZ' in UTC, from the instant's epoch microseconds."""
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    fraction = F.pmod(micros, F.lit(1_000_000))
    session_zone = F.current_timezone()
    wall = F.convert_timezone(session_zone, F.lit("UTC"), F.timestamp_seconds(seconds).cast("timestamp_ntz"))
    whole = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    return F.concat(whole, F.lit("."), F.lpad(fraction.cast("string"), 6, "0"), F.lit("Z"))
