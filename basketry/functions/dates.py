"""Invoice-date parsing and calendar features.

Invoice dates arrive as text in several layouts.  A distributed table has
no "first row" to guess a format from, so every accepted layout is listed
and each value is read by whichever layout matches the whole text:

* ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd HH:mm``, with a space or ``T``
  between date and time;
* ``M/d/yyyy H:mm`` and ``M/d/yyyy H:mm:ss``, month, day and hour with or
  without a leading zero.

Text that matches the year-first layout is cast to ``timestamp_ntz``;
text that matches the month-first layout is first rewritten year-first.
The layouts are checked with a regular expression before the cast, since
the cast alone would also accept other shapes (a bare year, fractions of
a second).  ``try_cast`` returns null for impossible dates such as
30 February.  Everything stays inside JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: year-first with space or T, and month-first with slashes.
# ``\z`` anchors at the very end (``$`` would also match before a final newline).
ISO_LAYOUT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?\z"
US_LAYOUT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:\d{2})?\z"


def parse_invoice_date(text: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of an invoice-date text, or null."""
    text = F.col(text) if isinstance(text, str) else text
    year_first = F.regexp_replace(text, US_LAYOUT, "$3-$1-$2 $4:$5$6")
    return (F.when(text.rlike(ISO_LAYOUT), text.try_cast("timestamp_ntz"))
            .when(text.rlike(US_LAYOUT), year_first.try_cast("timestamp_ntz")))


def invoice_month(ts: Column | str) -> Column:
    """Month of the year, 1 to 12."""
    return F.month(ts)


def invoice_hour(ts: Column | str) -> Column:
    """Hour of the day, 0 to 23, wall-clock."""
    return F.hour(ts)


def weekend_flag(ts: Column | str) -> Column:
    """1 on Saturday or Sunday, else 0 (``weekday`` counts Monday as 0)."""
    return (F.weekday(ts) >= 5).cast("int")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Calendar dates play no part: 23:00 to 01:00 the next day is 0 days.
    Subtracting wall-clock times keeps the session's time zone out of it.
    """
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def start_of_hour(ts: Column | str) -> Column:
    """The wall-clock hour that holds a ``timestamp_ntz`` of whole seconds, in any time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.second(ts))
