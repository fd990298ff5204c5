"""Keep one whole row per key.

Written as an aggregation (``min`` over a struct of the row) rather than a
``row_number`` window: the aggregation combines rows map-side before the shuffle, so a
hot key (one listing re-observed at every scrape) reaches the reducer as one row per
map task instead of as its whole history in a single sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    descending: bool = False,
) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (the last when ``descending``).

    NULL keys form their own group. Remaining ties are broken by the other columns, so
    the choice is deterministic; exact repeated rows collapse to one.
    """
    # Each value stands once in the struct: what orders the rows is also what is returned.
    first = {o if isinstance(o, str) else f"_order{i}": _as_col(o) for i, o in enumerate(order)}
    rest = [c for c in df.columns if c not in keys and c not in first]
    row = F.struct(*[o.alias(name) for name, o in first.items()], *rest)
    pick = F.max(row) if descending else F.min(row)
    # The keys come from the grouping, so a join on them needs no further shuffle.
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])
