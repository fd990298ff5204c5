"""Date and time column functions used by the market measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark import config


def week_start(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


def flow_of(status: Column) -> Column:
    """'enter' for a new listing, 'exit' for a listing leaving the market, else NULL."""
    pairs = [(s, "enter") for s in config.ENTRY_STATUSES] + [(s, "exit") for s in config.EXIT_STATUSES]
    m = F.create_map(*[F.lit(x) for p in pairs for x in p])
    return F.try_element_at(m, status)


def daypart_label(ts: Column) -> Column:
    """E.g. 'in the morning on Monday July 6, 2020': the hour's bin and the long date."""
    h = F.hour(ts)
    part = None
    for lo, hi, words in config.DAYPART_BINS:
        cond = h.between(lo, hi)
        part = F.when(cond, F.lit(words)) if part is None else part.when(cond, F.lit(words))
    return F.concat(part, F.lit(" on "), F.date_format(ts, "EEEE MMMM d, yyyy"))
