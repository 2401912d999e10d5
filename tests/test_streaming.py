"""Streams equal their batch forms, whatever the split into micro-batches and after restarts."""

import json
import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from helpers import rows_of
from tidemark.operators import models as M
from tidemark.plans import ingest
from tidemark.plans.incremental import daily_table
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.schemas import SOURCE_SCHEMAS
from tidemark.sources.tables import read_source
from tidemark.streaming import jobs as S

ENVELOPE = pa.schema([("id", pa.string()), ("process_at", pa.timestamp("us")), ("data", pa.string())])


def land(folder, name, rows, order):
    """Write one Parquet file of envelope rows; ``order`` sets its arrival (modification) time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    table = pa.Table.from_pylist([{"id": r[0], "process_at": r[1], "data": r[2]} for r in rows], ENVELOPE)
    pq.write_table(table, path)
    stamp = 1_700_000_000 + order * 10
    os.utime(path, (stamp, stamp))


def test_stage_stream_survives_a_restart_without_loss_or_repeats(spark, small, scratch):
    raw = sorted(read_source(spark, small, "raw_klines").collect(), key=lambda r: (r.process_at, r.id))
    thirds = [raw[: len(raw) // 3], raw[len(raw) // 3: 2 * len(raw) // 3], raw[2 * len(raw) // 3:]]
    landing, target, ck = f"{scratch}/landing", f"{scratch}/stg", f"{scratch}/ck"
    land(landing, "part-0.parquet", thirds[0], 0)
    land(landing, "part-1.parquet", thirds[1], 1)
    first = S.stream_stage_candles(spark, landing, target, ck, max_files_per_trigger=1)
    assert first.count() == len(thirds[0]) + len(thirds[1])
    # The query stopped; more rows arrive; the restarted query takes only those.
    land(landing, "part-2.parquet", thirds[2], 2)
    again = S.stream_stage_candles(spark, landing, target, ck, max_files_per_trigger=1)
    full = M.stage_candles(read_source(spark, small, "raw_klines"))
    assert rows_of(again.drop("processed_dttm")) == rows_of(full.drop("processed_dttm"))


def _doc(i, symbol, day, hour, price, volume):
    t = datetime.combine(day, datetime.min.time()) + timedelta(hours=hour)
    return {"_id": f"k{i:03d}", "symbol": symbol, "interval": "1h", "open_time": t.isoformat(),
            "close_time": (t + timedelta(minutes=59)).isoformat(), "open": price, "high": price,
            "low": price, "close": price, "volume": volume, "quote_asset_volume": volume,
            "number_of_trades": 1, "created_at": t.isoformat()}


def _loads():
    """Made-up loads: late candles inside and outside the one-day lookback."""
    d = [date(2025, 1, k) for k in range(1, 8)]
    plan = [
        (datetime(2025, 1, 2), [("A", d[0], 0, 10, 1), ("A", d[0], 5, 11, 2), ("B", d[0], 0, 50, 1)]),
        (datetime(2025, 1, 3), [("A", d[1], 0, 12, 1), ("A", d[0], 9, 13, 4)]),
        (datetime(2025, 1, 5), [("A", d[2], 0, 14, 1), ("B", d[3], 1, 51, 1), ("A", d[3], 2, 15, 1)]),
        (datetime(2025, 1, 6), [("A", d[1], 7, 99, 9), ("B", d[4], 0, 52, 1)]),
        (datetime(2025, 1, 7), [("B", d[3], 8, 53, 3), ("A", d[4], 3, 16, 1)]),
    ]
    loads, i = [], 0
    for process_at, cs in plan:
        rows = []
        for symbol, day, hour, price, volume in cs:
            doc = _doc(i, symbol, day, hour, price, volume)
            rows.append((doc["_id"], process_at, json.dumps(doc)))
            i += 1
        loads.append(rows)
    return loads


def _simulate(loads):
    """The lookback rule, one load at a time, in plain Python."""
    seen, table = [], {}
    for rows in loads:
        seen += [json.loads(r[2]) | {"process_at": r[1]} for r in rows]
        latest = max((k[1] for k in table), default=None)
        start = None if latest is None else latest - timedelta(days=1)
        groups = defaultdict(list)
        for c in seen:
            day = datetime.fromisoformat(c["open_time"]).date()
            if start is None or day >= start:
                groups[(c["symbol"], day)].append(c)
        for key, cs in groups.items():
            cs.sort(key=lambda c: (c["open_time"], c["close_time"], c["_id"]))
            table[key] = (Decimal(str(cs[0]["open"])), Decimal(str(cs[-1]["close"])),
                          sum(Decimal(str(c["volume"])) for c in cs), len(cs))
    return table


def _run_daily(spark, landing, ck, wh, max_files):
    raw = S.read_stream(spark, landing, SOURCE_SCHEMAS["raw_klines"], max_files)
    table = daily_table(wh)
    S._run(raw.writeStream.foreachBatch(S.daily_batch_writer(wh, table)), ck)
    return {(r.symbol, r.trade_date): (r.daily_open, r.daily_close, r.daily_volume, r.candles_count)
            for r in table.read().collect()}


def test_daily_stream_follows_the_lookback_rule_per_load(spark, scratch):
    loads = _loads()
    expected = _simulate(loads)
    # One load per micro-batch.
    for k, rows in enumerate(loads):
        land(f"{scratch}/one", f"load-{k}.parquet", rows, k)
    per_load = _run_daily(spark, f"{scratch}/one", f"{scratch}/ck1", Warehouse(spark, f"{scratch}/wh1"), 1)
    assert per_load == expected
    # All loads in one micro-batch give the same table.
    land(f"{scratch}/all", "all.parquet", [r for rows in loads for r in rows], 0)
    together = _run_daily(spark, f"{scratch}/all", f"{scratch}/ck2", Warehouse(spark, f"{scratch}/wh2"), None)
    assert together == expected
    # Late candle for 2025-01-02 (outside the lookback when it arrived) is ignored.
    assert expected[("A", date(2025, 1, 2))][3] == 1


def test_candle_collection_stream_equals_batch_collection(spark, small):
    streamed = S.run_stream_dedup_candles(spark, small)
    batch = ingest.run_collect_candles(spark, small)
    assert rows_of(streamed.drop("created_at")) == rows_of(batch.drop("created_at"))


def test_news_collection_stream_equals_batch_collection(spark, small):
    streamed = S.run_stream_dedup_news(spark, small)
    batch = ingest.run_collect_news(spark, small)
    assert rows_of(streamed) == rows_of(batch)
