"""Post-time expressions.  All times are UTC.

Day and week buckets are computed from epoch seconds with integer
arithmetic, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 1970-01-05, the first Monday after the epoch, in seconds.
FIRST_MONDAY = 4 * SECONDS_PER_DAY

CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The two accepted spellings of a post time, digits only, hours 00-23,
# minutes and seconds 00-59.  Impossible dates are caught when the parts
# are assembled into a timestamp.
_TIME_PART = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
SPACE_FORM = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_TIME_PART}\\z"
ISO_Z_FORM = f"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_TIME_PART}Z\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _assemble(s: Column) -> Column:
    """UTC timestamp from fixed-position parts of a well-formed string."""
    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).cast("int")

    return F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
        F.substring(s, 18, 2).cast("decimal(8,6)"), F.lit("UTC"))


def parse_post_time(c: Column | str, accept_iso_z: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (and, if allowed, ``yyyy-MM-ddTHH:mm:ssZ``)
    as a UTC timestamp.  Anything else, an impossible date or time, an empty
    string or NULL gives NULL instead of an error."""
    s = _col(c)
    ok = s.rlike(SPACE_FORM)
    if accept_iso_z:
        ok = ok | s.rlike(ISO_Z_FORM)
    return F.when(ok, _assemble(s))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_seconds(_col(ts))


def from_epoch_seconds(c: Column | str) -> Column:
    """Timestamp of an epoch-seconds value."""
    return F.timestamp_seconds(_col(c).cast("long"))


def day_start_seconds(epoch: Column | str) -> Column:
    e = _col(epoch).cast("long")
    return e - F.pmod(e, F.lit(SECONDS_PER_DAY))


def week_start_seconds(epoch: Column | str) -> Column:
    """Monday 00:00:00 UTC of the week holding ``epoch``."""
    e = _col(epoch).cast("long")
    return e - F.pmod(e - F.lit(FIRST_MONDAY), F.lit(SECONDS_PER_WEEK))


GRAINS = {"day": day_start_seconds, "week": week_start_seconds}


def bucket_start(epoch: Column | str, grain: str) -> Column:
    """Start of the UTC day or week (weeks start on Monday) as a timestamp;
    NULL epoch gives NULL."""
    return F.timestamp_seconds(GRAINS[grain](epoch))


def utc_date(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(epoch) / F.lit(SECONDS_PER_DAY)).cast("int"))


def format_time(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, in the session zone,
    which the jobs keep at UTC."""
    return F.date_format(_col(ts), CANONICAL_FORMAT)
