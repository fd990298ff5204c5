"""Display formats of the report tables: dollars, thousands, percentages, significant digits.

Rounding is half to even throughout, the convention of the report's number formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars(x: Column) -> Column:
    """'$1,234,567' (whole dollars); negatives as '-$1,234'."""
    whole = F.bround(x.cast("double"), 0)
    text = F.concat(F.lit("$"), F.format_number(F.abs(whole), 0))
    return F.when(x.isNull(), F.lit(None)).when(whole < 0, F.concat(F.lit("-"), text)).otherwise(text)


def thousands(x: Column) -> Column:
    """'$490k': the amount in thousands, rounded."""
    return F.concat(F.lit("$"), F.bround(x.cast("double") / 1000, 0).cast("long").cast("string"), F.lit("k"))


def percent(x: Column, decimals: int = 2) -> Column:
    """'-2.54%' for -0.0254."""
    return F.concat(F.format_number(x.cast("double") * 100, decimals), F.lit("%"))


def significant(x: Column, digits: int = 3) -> Column:
    """``x`` rounded to ``digits`` significant digits (0 stays 0)."""
    v = x.cast("double")
    scale = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(v))) - (digits - 1))
    return F.when(v == 0, F.lit(0.0)).otherwise(F.bround(v / scale, 0) * scale)


def truncate(text: Column, width: int = 16) -> Column:
    """Text longer than ``width`` characters cut to ``width`` with a trailing '...'."""
    return F.when(F.char_length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)


def week_range(week: Column) -> Column:
    """'Dates: 8/31 - 9/6' for the week starting on ``week``."""
    return F.concat(
        F.lit("Dates: "), F.date_format(week, "M/d"), F.lit(" - "), F.date_format(F.date_add(week, 6), "M/d")
    )
