"""Alerts for long stock-outs, raised while stock snapshots stream in.

The state of an article holds its recent snapshots, one per store and day: handing over a state costs far more than a
snapshot, and an article has many stores.  Whenever more arrive, the long runs of those stores before and after are compared and only the differences are written: alerts raised, and alerts taken
back because a later count of the same day found stock after all.  Days that can no longer change leave
the state.  Each micro-batch replaces its own earlier attempt, so a restart neither loses nor repeats alerts.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tableforge.plans.inventory import RESOLVED_STOCK_CTE_SQL
from tableforge.session import run_folder
from tableforge.sources.retail import SCHEMAS, STOCK, table_path
from tableforge.streaming.jobs import file_stream, run_available, write_batch

LONG_DAYS = 5
# Snapshots this much older than a pair's newest one may still arrive in a later micro-batch.
LATE_DAYS = 30

_EVENTS = "art_id bigint, id_tienda bigint, start_date date, alert_date date, stock_transito bigint, raised boolean"

# day number -> (id_snapshot, stock on hand, stock in transit)
Snapshots = dict[int, tuple[int, int | None, int | None]]


def long_runs(snapshots: Snapshots) -> dict[int, tuple[int, int | None]]:
    """First day of every long run, with the day it became long and the stock then in transit."""
    found, start = {}, None
    for day in sorted(snapshots):
        _, on_hand, transit = snapshots[day]
        if on_hand != 0:
            start = None
            continue
        start = day if start is None else start
        if start not in found and day - start >= LONG_DAYS - 1:
            found[start] = day, transit
    return found


def _whole(column: pd.Series) -> list[int | None]:
    """Whole numbers, which arrive as floats beside nulls."""
    return [None if value is None or value != value else int(value) for value in column.tolist()]


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    kept = json.loads(state.get[0]) if state.exists else []
    stores: dict[int | None, tuple[int, Snapshots]] = {
        store: (settled, {day: tuple(rest) for day, *rest in days}) for store, settled, days in kept}
    before = {}
    for frame in frames:
        values = (_whole(frame[c]) for c in ("id_tienda", "id_snapshot", "stock_fisico", "stock_transito"))
        for date, store, *row in zip(frame["fec_snapshot"], *values):
            settled, snapshots = stores.setdefault(store, (0, {}))
            if store not in before:
                before[store] = long_runs(snapshots)
            day = date.toordinal()
            if day > settled and (day not in snapshots or snapshots[day][0] < row[0]):
                snapshots[day] = tuple(row)
    changes, date = [], datetime.date.fromordinal
    for store, earlier in before.items():
        settled, snapshots = stores[store]
        after = long_runs(snapshots)
        changes += [(*key, store, date(start), date(day), transit, True)
                    for start, (day, transit) in after.items() if earlier.get(start) != (day, transit)]
        changes += [(*key, store, date(start), date(earlier[start][0]), earlier[start][1], False) for start in earlier.keys() - after.keys()]
        # no run reaches across a day with stock, so everything up to the last settled one can go
        newest = max(snapshots, default=0)
        settled = max([settled, *(day for day, (_, on_hand, _) in snapshots.items() if on_hand != 0 and day <= newest - LATE_DAYS)])
        stores[store] = settled, {day: row for day, row in snapshots.items() if day > settled}
    state.update((json.dumps([(store, settled, [(day, *row) for day, row in days.items()]) for store, (settled, days) in stores.items()]),))
    if changes:
        yield pd.DataFrame(changes, columns=["art_id", "id_tienda", "start_date", "alert_date", "stock_transito", "raised"]).astype(
            {"id_tienda": "Int64", "stock_transito": "Int64"})


def follow_stockouts(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream the snapshots at ``source``; the alerts that stand: one per run of at least ``LONG_DAYS`` days without stock."""
    stream = file_stream(spark, source, SCHEMAS[STOCK], max_files).where("fec_snapshot IS NOT NULL AND id_snapshot IS NOT NULL")
    events = stream.select("art_id", "id_tienda", "id_snapshot", "fec_snapshot", "stock_fisico", "stock_transito").groupBy(
        "art_id").applyInPandasWithState(
            _follow, _EVENTS, "stores string", "append", GroupStateTimeout.NoTimeout)
    run_available(events, f"{out_dir}/_checkpoint", lambda batch, number: write_batch(batch, f"{out_dir}/events", number))
    return standing_alerts(spark.read.parquet(f"{out_dir}/events"))


def standing_alerts(events: DataFrame) -> DataFrame:
    """The last word on every run, without alerts that were taken back."""
    last = F.max_by(F.struct("alert_date", "stock_transito", "raised"), "batch")
    return events.groupBy("art_id", "id_tienda", "start_date").agg(last.alias("last")).where("last.raised").select(
        "art_id", "id_tienda", "start_date", "last.alert_date", "last.stock_transito")


def stream_long_stockout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per long stock-out of the streamed stock snapshots."""
    return follow_stockouts(spark, table_path(folder, STOCK), run_folder(spark, "stream_long_stockout_alerts"))


# DuckDB reference over the whole table.
STREAM_LONG_STOCKOUT_ALERTS_SQL = f"""WITH {RESOLVED_STOCK_CTE_SQL},
o AS (SELECT *, count(*) FILTER (WHERE stock_fisico <> 0) OVER (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot) AS run FROM resolved),
r AS (SELECT *, min(fec_snapshot) OVER (PARTITION BY art_id, id_tienda, run) AS start_date FROM o WHERE stock_fisico = 0)
SELECT art_id, id_tienda, start_date, fec_snapshot AS alert_date, stock_transito FROM r
WHERE fec_snapshot >= start_date + {LONG_DAYS - 1}
QUALIFY row_number() OVER (PARTITION BY art_id, id_tienda, start_date ORDER BY fec_snapshot) = 1"""
