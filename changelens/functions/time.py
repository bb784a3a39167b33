"""Time helpers that do not depend on the session time zone.

Dates and minutes are computed from epoch microseconds, so a job returns the
same UTC calendar values whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000

# A zone designator at the end of ISO-8601 text, after a time: Z, +hh:mm, +hhmm or +hh.
_ZONE_SUFFIX = r"(Z|z|[T ]\d.*[+-]\d{2}(:?\d{2})?)$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_micros(ts, unit_micros: int) -> Column:
    """Floor a timestamp to a whole number of ``unit_micros`` since the epoch."""
    m = F.unix_micros(_c(ts))
    return F.timestamp_micros(F.floor(m / F.lit(unit_micros)).cast("long") * F.lit(unit_micros))


def parse_iso_utc(text) -> Column:
    """Parse ISO-8601 text to a timestamp; text without a zone is read as UTC.

    Unparsable text gives NULL instead of failing the job.
    """
    t = F.trim(_c(text))
    zoned = (
        F.when(t.rlike(_ZONE_SUFFIX), t)
        .when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z")))
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.try_to_timestamp(zoned)


def iso_utc_text(ts) -> Column:
    """ISO-8601 UTC text with microseconds and a trailing Z, e.g. 2024-05-01T00:00:00.000000Z."""
    micros = F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_DAY))
    hour = F.floor(micros / MICROS_PER_HOUR)
    minute = F.pmod(F.floor(micros / MICROS_PER_MINUTE), F.lit(60))
    second = F.pmod(F.floor(micros / 1_000_000), F.lit(60))
    time = F.format_string("T%02d:%02d:%02d.%06dZ", hour, minute, second, F.pmod(micros, F.lit(1_000_000)))
    return F.concat(utc_date(ts).cast("string"), time)


def epoch_millis(ts) -> Column:
    return F.unix_millis(_c(ts))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microsecond precision, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)
