"""Stock changes, replayed reorder policies and long stock-outs, on small tables with known results."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import numpy as np
import pytest

from tableforge.plans import stock_flow
from tableforge.sources.retail import SCHEMAS, STOCK, read_table
from tableforge.streaming import stockouts

from compare import assert_same


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stock_changes_match_reference_sql(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same(stock_flow.explain_stock_changes(spark, folder), folder, stock_flow.EXPLAIN_STOCK_CHANGES_SQL)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_long_stockouts_match_reference_sql(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    assert_same(stockouts.stream_long_stockout_alerts(spark, folder), folder, stockouts.STREAM_LONG_STOCKOUT_ALERTS_SQL)


def day_by_day(stock, low, high, lead, demand):
    """The policy for one pair, with a list of open orders."""
    due, lost, orders, ordered, out, total = defaultdict(int), 0, 0, 0, 0, 0
    for day, wanted in enumerate(demand):
        stock += due.pop(day, 0)
        lost += max(0, wanted - stock)
        stock = max(0, stock - wanted)
        position = stock + sum(due.values())
        if position < low and position < high:
            due[day + lead] += high - position
            orders, ordered = orders + 1, ordered + high - position
        out, total = out + (stock == 0), total + stock
    return lost, orders, ordered, out, total


def test_replay_equals_one_pair_at_a_time():
    draw = np.random.default_rng(3)
    pairs = 200
    stock, low, high = draw.integers(0, 60, pairs), draw.integers(0, 50, pairs), draw.integers(0, 90, pairs)
    lead, demand = draw.integers(1, 40, pairs), draw.poisson(3, (120, pairs))
    got = stock_flow.replay(stock, low, high, lead, demand)
    for i in range(pairs):
        assert tuple(column[i] for column in got.values()) == day_by_day(stock[i], low[i], high[i], lead[i], demand[:, i])


def test_replayed_policies_cover_every_pair_with_a_lead_time(spark, sf01):
    rows = stock_flow.simulate_replenishment_policy(spark, sf01).toPandas()
    stock, articles, suppliers = (read_table(spark, sf01, t) for t in (STOCK, "mstr_articulos", "mstr_proveedores"))
    known = articles.join(suppliers, "id_proveedor", "left_semi").select("art_id").distinct()
    assert len(rows) == stock.join(known, "art_id").select("art_id", "id_tienda").distinct().count()
    assert not rows.duplicated(["art_id", "id_tienda"]).any()
    assert (rows.lost_units <= rows.demand_units).all() and rows.stockout_days.between(0, 730).all() and rows.demand_units.sum() > 0


def test_alerts_survive_restarts_recounts_and_late_days(spark, scratch):
    first = datetime.date(2024, 1, 1)

    def arrive(name, rows):
        # (pair, day, id, on hand); the stock in transit is the id
        spark.createDataFrame([(i, pair, 1, first + datetime.timedelta(day), on_hand, i, 0, 0, 0) for pair, day, i, on_hand in rows],
                              SCHEMAS[STOCK]).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
        found = stockouts.follow_stockouts(spark, f"{scratch}/landing/*", f"{scratch}/out", max_files=1)
        return sorted((r.art_id, (r.start_date - first).days, (r.alert_date - first).days, r.stock_transito) for r in found.collect())

    # pair 1 is out for long, pair 2 for four days, pair 3 with days missing
    assert arrive("a", [(1, d, 10 + d, 0) for d in range(7)] + [(2, d, 20 + d, 0) for d in range(4)] + [(3, 0, 30, 0), (3, 9, 39, 0)]) == [
        (1, 0, 4, 14), (3, 0, 9, 39)]
    # the same run goes on, a recount finds stock for pair 3, and pair 2 reaches its fifth day
    assert arrive("b", [(1, 7, 17, 0), (3, 0, 40, 5), (2, 4, 24, 0)]) == [(1, 0, 4, 14), (2, 0, 4, 24)]
    # a second run gives its own alert, also after old days have left the state
    assert arrive("c", [(1, 8, 18, 3)] + [(1, d, 100 + d, 0) for d in range(60, 66)]) == [(1, 0, 4, 14), (1, 60, 64, 164), (2, 0, 4, 24)]
    assert arrive("d", [(1, 66, 166, 0)]) == [(1, 0, 4, 14), (1, 60, 64, 164), (2, 0, 4, 24)]


def test_stores_of_an_article_share_a_state(spark, scratch):
    first = datetime.date(2024, 1, 1)
    rows = [(100 * store + day, article, store, first + datetime.timedelta(day), 0 if day >= store else 9, None if store == 2 else day, 0, 0, 0)
            for article in (1, 2) for store in range(6) for day in range(8)]
    spark.createDataFrame(rows, SCHEMAS[STOCK]).write.parquet(f"{scratch}/landing")
    found = stockouts.follow_stockouts(spark, f"{scratch}/landing", f"{scratch}/out").collect()
    assert sorted((r.art_id, r.id_tienda, (r.start_date - first).days, r.stock_transito) for r in found) == [
        (article, store, store, None if store == 2 else store + 4) for article in (1, 2) for store in range(4)]
    assert spark.read.format("statestore").load(f"{scratch}/out/_checkpoint").count() == 2
