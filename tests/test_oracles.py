"""Each job against an independent DuckDB statement over the same tables."""

from collections import Counter

import pytest

from lakeshape.plans import catalog, harvest, names, shop
from oracle import duck


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_estimated_customers_are_near_the_exact_count(spark, root, con):
    exact = dict(con.execute("SELECT state, count(DISTINCT customer_id) FROM shop_sales GROUP BY state").fetchall())
    found = {r.state: r.customers_estimate for r in shop.approx_distinct_customers_by_state(spark, root).collect()}
    assert found == {state: pytest.approx(n, rel=0.05, abs=1) for state, n in exact.items()}


def test_feed_counts_add_up_the_harvest(spark, root):
    records = Counter((r.run_id, r.ingest_date, r.feed) for r in harvest.harvest_catalog(spark, root).collect())
    counts = harvest.harvest_feed_counts(spark, root).collect()
    assert len(counts) == len(records) and {(r.run_id, r.ingest_date, r.feed): r.records for r in counts} == records
