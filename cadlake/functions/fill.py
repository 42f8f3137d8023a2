"""Repeatable column fills.

The registry's company file carries no opening date, so loaders give every
company a stand-in date.  It is derived from a hash of a seed and the key, so
reruns and other engines give the same date for the same key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_START = dt.date(2018, 1, 1)
DEFAULT_END = dt.date(2026, 1, 1)
DEFAULT_SEED = 42


def fill_date_column(
    key: Column | str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    seed: int = DEFAULT_SEED,
) -> Column:
    """``start`` plus ``h mod days`` days, ``days`` counting both ends.

    ``h`` is the first eight hex digits, as an unsigned integer, of the MD5 of
    the UTF-8 text ``f"{seed}:{key}"``.
    """
    key = F.col(key) if isinstance(key, str) else key
    days = (end - start).days + 1
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.date_add(F.lit(start), (h % F.lit(days)).cast("int"))
