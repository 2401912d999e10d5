"""Refreshes equal whole rebuilds, and reconciled raw tables equal their documents."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from tidemark.operators import ingest as I
from tidemark.plans import incremental, refresh
from tidemark.plans.ingest import RawTable
from tidemark.plans.rebuild import rebuild
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.schemas import CANDLE_DOC, NEWS_DOC, RAW_ENVELOPE

T0, T1 = datetime(2025, 1, 1), datetime(2025, 2, 2)


def stored_rows(wh):
    tables = [incremental.staged_candles_table(wh), incremental.staged_news_table(wh), incremental.daily_table(wh), incremental.enriched_news_table(wh)]
    marts = [(name, wh.read("dm", name)) for name in ("market_overview", "news_impact")]
    return {name: rows_of(df.drop("processed_dttm")) for name, df in [(t.name, t.read()) for t in tables] + marts}


def set_aside(failed):
    return [] if failed is None else rows_of(failed, ["id", "process_at", "reasons"])


def made_up_loads(spark):
    """Candles of four days and articles in two loads; the second one brings late candles and failing rows."""
    candles, news = [], []
    for i in range(24):
        load = T1 if i % 6 == 5 or i > 19 else T0
        opened = f"2025-01-{i // 6 + 1:02}T{i % 6:02}:00:00"
        interval = "3m" if i in (3, 17) else "1h"
        candles.append((f"c{i:02}", load, f'{{"symbol": "{"AB"[i % 12 == 7]}", "interval": "{interval}", "open_time": "{opened}", "close_time": "{opened}", '
                        f'"open": {i + 1}, "high": {i + 2}, "low": {i}, "close": {i * 7 % 5 + 1}, "volume": {i}}}'))
        source = "" if i in (1, 23) else '"source": "s", '
        news.append((f"n{i:02}", load, f'{{"guid": "g{i}", {source}"title": "Prices {"rise" if i % 3 else "fall"}", "link": "l", "pub_date": "{opened}"}}'))
    return {"raw_klines": spark.createDataFrame(candles, RAW_ENVELOPE), "raw_news": spark.createDataFrame(news, RAW_ENVELOPE)}


def test_two_refreshes_equal_a_whole_rebuild(spark, scratch, monkeypatch):
    raw = made_up_loads(spark)
    cutoff = F.col("process_at") <= F.lit(T0)
    wh = Warehouse(spark, f"{scratch}/lasting")
    refresh.refresh_marts(wh, {name: rows.where(cutoff) for name, rows in raw.items()})
    before = {r[:2]: r for r in rows_of(incremental.daily_table(wh).read(), ["symbol", "trade_date", "daily_close", "daily_volume", "candles_count"])}

    # The second run stops once its bars are replaced, and is repeated.
    with monkeypatch.context() as broken:
        broken.setattr(refresh.M, "enrich_news", lambda news: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_marts(wh, raw)
    report = rows_of(refresh.refresh_marts(wh, raw))
    after = stored_rows(wh)

    whole = Warehouse(spark, f"{scratch}/whole")
    layers = rebuild(whole, raw)
    for name, rows in after.items():
        assert rows == rows_of(layers[name].drop("processed_dttm")), name
    for name in ("stg_candles", "stg_news"):
        assert set_aside(refresh.quarantine_table(wh, name).read()) == set_aside(whole.read("quarantine", name))

    bars = {r[:2]: r for r in rows_of(layers["daily_ohlcv"], ["symbol", "trade_date", "daily_close", "daily_volume", "candles_count"])}
    late = layers["stg_candles"].where(~cutoff).select("symbol", F.to_date("open_time").alias("d")).distinct()
    touched = {tuple(r) for r in late.collect()}
    assert {r[:2] for r in report} == touched and touched < bars.keys() and any(r[2] is not None for r in report)
    for r in report:
        assert (r[3], r[5], r[7]) == bars[r[:2]][2:] and (r[2], r[4], r[6]) == before.get(r[:2], (None,) * 5)[2:]
    assert all(bars[k] == before[k] for k in bars.keys() - touched)
    assert refresh.refresh_marts(wh, raw).isEmpty() and stored_rows(wh) == after


def candle(i, **changes):
    values = dict(_id=i, symbol="A", interval="1m", open_time=T0, close_time=T0, number_of_trades=5, created_at=T0)
    values |= {f.name: Decimal("1.5") for f in CANDLE_DOC.fields if f.dataType.typeName() == "decimal"}
    return tuple((values | changes)[n] for n in CANDLE_DOC.fieldNames())


def test_reconciling_finds_and_mends_each_difference(spark, scratch):
    docs = spark.createDataFrame([candle(i) for i in ["same", "text", "close", "broken", "array", "absent", ""]]
                                 + [candle("nulls", volume=None, low=None), candle("big", volume=Decimal("200000000000.00000001"))], CANDLE_DOC)
    edits = {
        "text": lambda d: d.replace('"symbol":"A"', '"symbol":"a"'),
        "close": lambda d: d.replace('"close":1.50000000', '"close":1.50000001').replace('"number_of_trades":5,', ""),
        "broken": lambda d: d[:-2],
        "array": lambda d: f"[{d}]",
        "nulls": lambda d: d.replace('"volume":null,', "").replace('"low":null', '"low":"cheap"'),  # made-up unreadable price
        "big": lambda d: d.replace("200000000000.00000001", "200000000000"),
        "same": lambda d: d.replace('"open":1.50000000', '"open":"1.5"'),
    }
    rows = [(r.id, r.process_at, edits.get(r.id, str)(r.data)) for r in I.to_raw_envelope(docs, T0).collect() if r.id != "absent"] + [("lost", T0, "{}")]
    spark.createDataFrame(rows, RAW_ENVELOPE).write.parquet(f"{scratch}/raw_klines.parquet")
    raw = RawTable(Warehouse(spark, f"{scratch}/own"), "raw_klines", f"{scratch}/raw_klines.parquet")
    every = sorted(set(CANDLE_DOC.fieldNames()) - {"_id"})
    found = {r.id: (r.difference, r.changed_fields) for r in refresh.reconcile_raw(raw, docs, CANDLE_DOC, T1).collect()}
    assert found == {"text": ("changed", ["symbol"]), "close": ("changed", ["close", "number_of_trades"]), "broken": ("changed", every),
                     "array": ("changed", every), "nulls": ("changed", ["low"]), "absent": ("missing", []), "lost": ("lost", [])}
    assert {r.id: r.process_at for r in raw.read().collect()} == {
        r: T1 if r in found and r != "lost" else T0 for r in ["same", "big", *found]}
    files = raw.read().inputFiles()
    assert [tuple(r)[1:3] for r in refresh.reconcile_raw(raw, docs, CANDLE_DOC, T1).collect()] == [("lost", "lost")]
    assert sorted(raw.read().inputFiles()) == sorted(files)


def test_categories_are_compared_in_order(spark, scratch):
    docs = spark.createDataFrame([(i, "g", "s", "t", "l", "d", T0, ["a", "b"], T0) for i in ("x", "y")], NEWS_DOC)
    rows = [(r.id, r.process_at, r.data.replace('["a","b"]', '["b","a"]') if r.id == "y" else r.data) for r in I.to_raw_envelope(docs, T0).collect()]
    raw = RawTable(Warehouse(spark, scratch), "raw_news")
    raw.append(spark.createDataFrame(rows, RAW_ENVELOPE))
    assert rows_of(refresh.reconcile_raw(raw, docs, NEWS_DOC, T1)) == [("raw_news", "y", "changed", ("categories",))]
    assert refresh.reconcile_raw(raw, docs, NEWS_DOC, T1).isEmpty()
