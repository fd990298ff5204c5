"""Loading jobs: replaying a load adds nothing, and a load stopped part-way heals when rerun."""

from __future__ import annotations

import tempfile

import pytest
from tidemark.sources.tables import SCHEMAS, table_path


def _warehouse(spark, source: str) -> str:
    target = tempfile.mkdtemp(prefix="warehouse-")
    for name in ("property_records", "listing_updates", "geocodes"):
        spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name)).write.parquet(table_path(target, name))
    return target


def _keys(df):
    return sorted((r.update_id, r.prop_id) for r in df.select("update_id", "prop_id").collect())


def test_long_chains_of_shared_numbers_end_in_one_listing(spark):
    from tidemark.operators.warehouse import split_listings

    # Listing k has numbers k and k + 1, in an order that hides the smallest id; 1000 more share one number.
    order = [(k * 37) % 101 for k in range(101)]
    rows = [(order[k], n) for k in range(101) for n in (k, k + 1)] + [(5000 + k, 9999) for k in range(1000)] + [(7, None), (9000, None), (None, 3)]
    got = {r.prop_id: (r.merged_id, r.group_size) for r in split_listings(spark.createDataFrame(rows, "prop_id long, mls_no long")).collect()}
    assert {got[k] for k in range(101)} == {(0, 101)}
    assert {got[5000 + k] for k in range(1000)} == {(5000, 1000)} and got[9000] == (9000, 1) and len(got) == 1102


def test_a_stopped_replacement_changes_nothing(spark, odd):
    from tidemark.sources.tables import replace_tables, scan_table

    wh = _warehouse(spark, odd)
    before = scan_table(spark, wh, "geocodes").count()
    broken = spark.range(3).selectExpr("if(id = 2, raise_error('stopped'), 'x') AS address")
    with pytest.raises(Exception, match="stopped"):
        replace_tables(spark, wh, {"listing_updates": scan_table(spark, wh, "listing_updates").limit(1), "geocodes": broken})
    assert scan_table(spark, wh, "geocodes").count() == before and scan_table(spark, wh, "listing_updates").count() > 1
    replace_tables(spark, wh, {"geocodes": scan_table(spark, wh, "geocodes").limit(2)})
    assert scan_table(spark, wh, "geocodes").count() == 2 and scan_table(spark, wh, "listing_updates").count() > 1


def test_supply_agrees_with_the_inventory_of_a_month_end(spark, sf0001):
    import datetime as dt

    from tidemark.plans import report

    supply = report.months_of_supply(spark, sf0001).collect()
    months = {r.month for r in supply}
    assert len(months) > 4
    for month in months:
        end = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time()) - dt.timedelta(microseconds=1)
        want: dict = {}
        for r in report.active_inventory_by_area(spark, sf0001, end).collect():
            want[r.loc_bin] = want.get(r.loc_bin, 0) + r.n_active
        assert {r.loc_bin: r.active for r in supply if r.month == month and r.active} == want
