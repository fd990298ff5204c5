"""Checks see what the files hold, and models know only the categories their fit has seen."""

from __future__ import annotations

import pytest

from tidemark.operators import valuation
from tidemark.operators.linear import known_level


def test_style_seen_only_in_incomplete_rows_is_unknown(spark):
    rows = [(i, "Sold", "xy"[i % 2], 100_000 + i, i % 3 == 0, 1 + i % 2, 20 + i, None, 200.0, 900.0 + i) for i in range(12)]
    rows.append((12, "Sold", "z", 1, None, None, None, None, 200.0, 900.0))
    columns = (
        "id int, status string, style string, price int, garage boolean, bathrooms int, building_age int, waterfront string, "
        "local_rate double, sqft double"
    )
    _, _, styles = valuation.fit_sale_price(spark.createDataFrame(rows, columns))
    assert sorted(styles) == ["x", "y"]
    assert not spark.createDataFrame([("z",)], "style string").select(known_level("style", styles)).first()[0]
