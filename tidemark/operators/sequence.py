"""Previous-row lookups within a key, without gathering a key's rows in one task.

A ``lag`` window partitioned by the key would sort all of a key's rows in a single task, so one
parcel holding a large share of the events would stall the stage. Rows are numbered globally in
(key, order) instead, each task numbering its own range, and each row finds its predecessor by an
equi-join on the number minus one: the join key is unique, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.warehouse import dense_number


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], value: str, name: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row with the same ``key`` in ``order`` (NULL for
    the first row of a key). Rows with a NULL key get NULL. ``tie_break`` columns settle rows
    that tie on ``order``."""
    numbered = dense_number(df, [F.col(c).asc_nulls_last() for c in (key, *order, *tie_break)])
    prev = numbered.select(
        (F.col("_n") + 1).alias("_n"), F.col(key).alias("_prev_key"), F.col(value).alias("_prev_value")
    )
    joined = numbered.join(prev, "_n", "left")
    same = F.col(key).isNotNull() & (F.col("_prev_key") == F.col(key))
    return joined.withColumn(name, F.when(same, F.col("_prev_value"))).drop("_n", "_prev_key", "_prev_value")
