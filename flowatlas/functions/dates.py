"""Date and timestamp expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

SECONDS_PER_DAY = 24 * 60 * 60
MICROS_PER_SECOND = 1_000_000


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def within_utc_days(timestamp: str, start: dt.date, end: dt.date) -> str:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that allows predicate pushdown."""
    return f"{timestamp} >= TIMESTAMP '{start} 00:00:00Z' AND {timestamp} <= TIMESTAMP '{end} 23:59:59.999999Z'"


def micros_between(start: str, end: str) -> str:
    """Return the elapsed microseconds, unaffected by DST changes; negative if ``end`` precedes ``start``."""
    return f"(unix_micros({end}) - unix_micros({start}))"
