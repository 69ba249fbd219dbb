"""Time parsing: ISO-8601 text to epoch milliseconds and UTC dates.

Accepted text is ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction of 1 to 9
digits and a ``Z`` or ``+hh:mm``/``-hh:mm`` offset. Anything else, including
null or empty text, parses to null rather than raising. Digits beyond the
millisecond are truncated. Results do not depend on the session time zone:
every accepted text names an instant, and dates are computed from epoch
milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict shape of an accepted instant (fraction 0-9 digits, Z or hh:mm offset).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(text) -> Column:
    """TIMESTAMP of an ISO-8601 instant, null when the text is not one."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def epoch_ms(text) -> Column:
    """Epoch milliseconds (bigint) of an ISO-8601 instant, sub-ms truncated."""
    return F.unix_millis(instant(text))


def epoch_us(text) -> Column:
    """Epoch microseconds (bigint) of an ISO-8601 instant."""
    return F.unix_micros(instant(text))


def utc_date_of_ms(ms) -> Column:
    """``yyyy-MM-dd`` UTC calendar date of epoch milliseconds."""
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")
