"""Repaired, resampled, missing and lost candles: hand-worked cases and plain-Python versions."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from helpers import rows_of
from tidemark.operators import candles as C
from tidemark.operators.ingest import to_raw_envelope
from tidemark.plans import ingest, rebuild
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.schemas import CANDLE_DOC, PARSED_CANDLE, SOURCE_SCHEMAS
from tidemark.sources.tables import read_source

T0 = datetime(2025, 1, 1)
MINUTES = {"1m": 1, "5m": 5, "15m": 15, "1h": 60, "4h": 240, "1d": 1440}


def doc(_id, time, close="1", stored=10.0, interval="1m", symbol="AUSDT", **other):
    """A made-up document of a candle `time` minutes into the day, stored so many minutes after its start."""
    start = T0 + timedelta(minutes=time)
    values = {c: Decimal(close) for c in ("open", "high", "low", "close", "volume", "quote_asset_volume")}
    row = {"_id": _id, "symbol": symbol, "interval": interval, "open_time": start, **values, "number_of_trades": 1,
           "close_time": start + timedelta(minutes=MINUTES.get(interval, 3)) - timedelta(milliseconds=1),
           "created_at": start + timedelta(minutes=stored), **other}
    return tuple(row.get(f) for f in CANDLE_DOC.fieldNames())


def polled(payload, position, *args, **kwargs):
    row = dict(zip(CANDLE_DOC.fieldNames(), doc(None, *args, **kwargs)))
    return tuple({**row, "payload_id": payload, "position": position}[f] for f in PARSED_CANDLE.fieldNames())


def test_the_best_copy_wins_in_any_order(spark):
    docs = [doc("a", 0, "1", 0.5), doc("b", 0, "2", 3), doc("c", 0, "3", 2),  # b: closed, stored last
            doc("a1", 1, "4", 0.5), doc("b1", 1, "5", 0.7),  # none closed
            doc("z", 2, "6", 5), doc("y", 2, "7", 5),  # tie: stored before polled, then largest id
            doc("n", 3, "8", 5, volume=None)]  # its NULL stays
    polls = [polled(9, 0, 2, "9", 5), polled(1, 0, 3, "10", 4), polled(1, 7, 4, "11", 4), polled(2, 3, 4, "12", 4), polled(2, 1, 4, "13", 4)]
    want = [(0, 2, True, 3, 2), (1, 5, False, 2, 5), (2, 6, True, 3, 6), (3, 8, True, 2, None), (4, 12, True, 3, 12)]
    for turn in range(2):
        random.Random(turn).shuffle(docs), random.Random(turn).shuffle(polls)
        got = C.repair_candles(spark.createDataFrame(docs, CANDLE_DOC), spark.createDataFrame(polls, PARSED_CANDLE)).orderBy("open_time").collect()
        assert [(r.open_time.minute, r.close, r.is_closed, r.copies, r.volume) for r in got] == want


@pytest.fixture(scope="module")
def made(spark):
    """Repaired candles of two symbols with gaps, several intervals and some unfinished ones."""
    rng, rows = random.Random(5), []
    for symbol, interval, days in [("AUSDT", "1m", 3), ("AUSDT", "5m", 2), ("BUSDT", "15m", 3), ("BUSDT", "1h", 4), ("BUSDT", "3m", 1), ("CUSDT", "1d", 9)]:
        step, at = MINUTES.get(interval, 3), 0
        while at < days * 1440:
            if rng.random() < 0.01:
                at += step * rng.choice([1, 2, 30, 1100])
            rows.append(doc(None, at, str(rng.randrange(1, 99)), 0.1 if rng.random() < 0.03 else 9999, interval, symbol, volume=None if rng.random() < 0.1 else Decimal(3)))
            at += step
    rows.append(doc(None, 3 * 1440 + 0.5, "1", 9999))  # off the grid
    return C.repair_candles(spark.createDataFrame(rows, CANDLE_DOC), spark.createDataFrame([], PARSED_CANDLE))


def test_resampled_like_plain_python(made):
    buckets = defaultdict(lambda: defaultdict(list))
    for r in made.collect():
        for target, length in list(MINUTES.items())[1:]:
            if r.interval in MINUTES and MINUTES[r.interval] <= length:
                since = (r.open_time - T0) // timedelta(minutes=length)
                buckets[r.symbol, target, T0 + since * timedelta(minutes=length)][r.interval].append(r)
    want = {}
    for key, sources in buckets.items():
        used = max(sources, key=lambda i: (len(sources[i]) * MINUTES[i], -MINUTES[i]))
        c = sorted(sources[used], key=lambda r: r.open_time)
        volume = [r.volume for r in c if r.volume is not None]
        want[key] = (c[0].open, max(r.high for r in c), min(r.low for r in c), c[-1].close, sum(volume) if volume else None, len(c), used, len(c) * MINUTES[used] / MINUTES[key[1]])
    got = C.resample_candles(made).collect()
    assert len(got) == len(want)
    assert {(r.symbol, r.interval, r.open_time): (r.open, r.high, r.low, r.close, r.volume, r.number_of_trades, r.source_interval, r.coverage) for r in got} == want


@pytest.mark.parametrize("most", [7, 1000])
def test_requests_hold_every_wanted_time_once(made, most):
    series = defaultdict(dict)
    for r in made.collect():
        if r.interval in MINUTES:
            series[r.symbol, r.interval][r.open_time] = r.is_closed
    want = []
    for (symbol, interval), times in series.items():
        step, known, wanted = timedelta(minutes=MINUTES[interval]), sorted(times), {}
        for a, b in zip(known, known[1:] + [None]):
            if not times[a]:
                wanted[a] = 1
            while b and a + step < b:
                a += step
                wanted[a] = 0
        run = []
        for t in sorted(wanted) + [None]:
            if run and (t is None or t != run[-1] + step):
                want += [(symbol, interval, p[0], p[-1], len(p), sum(wanted[x] for x in p)) for p in (run[i:i + most] for i in range(0, len(run), most))]
                run = []
            run.append(t)
    got = [tuple(r) for r in C.backfill_requests(made, most).collect()]
    assert sorted(got) == sorted(want) and len(want) > 20


def test_lost_documents_return_once(spark, scratch):
    lost = [doc("b", 1, stored=5), doc("a", 1, stored=5), doc("c", 1, stored=4, created_at=None), doc("d", 2), doc("e", 3, symbol=None), doc("f", 3, symbol=None)]
    stored = [doc("kept", 0), doc("other", 2)]
    raw = to_raw_envelope(spark.createDataFrame(lost + stored[:1], CANDLE_DOC), T0)
    path = f"{scratch}/docs"
    spark.createDataFrame(stored, CANDLE_DOC).write.parquet(path)
    collection = ingest.DocumentCollection(Warehouse(spark, scratch), "kline_docs", CANDLE_DOC, path)
    got = {r._id: r for r in rebuild.restore_candle_docs(collection, raw, datetime(2025, 2, 1)).collect()}
    assert set(got) == {"a", "e", "f"}
    assert tuple(got["a"]) == lost[1]
    assert collection.read().count() == 5
    assert rebuild.restore_candle_docs(collection, raw, datetime(2025, 2, 1)).count() == 0


def test_stored_tables_restore_and_repair(spark, small):
    docs = read_source(spark, small, "kline_docs")
    got = rebuild.run_restore_candle_docs(spark, small)
    known = {r[0] for r in docs.select("_id").collect()}
    keys = {tuple(r) for r in docs.select(*C.CANDLE_KEY).collect()}
    assert not any(r._id in known or (r.symbol, r.interval, r.open_time) in keys or r.created_at is None for r in got.collect())
    repaired = rebuild.run_repair_candles(spark, small)
    assert repaired.count() == repaired.select(*C.CANDLE_KEY).distinct().count()
    assert keys <= {tuple(r) for r in repaired.select(*C.CANDLE_KEY).collect()}


def test_a_load_with_nothing_new_adds_no_file(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    docs = read_source(spark, small, "kline_docs")
    raw = ingest.RawTable(wh, "raw_klines", f"{small}/raw_klines.parquet")
    before = read_source(spark, small, "raw_klines")
    first = ingest.load_raw(raw, docs)
    stored = raw.appended().inputFiles()
    assert rows_of(first.select("id")) == sorted({(r[0],) for r in before.select("id").collect()} | {(r[0],) for r in docs.select("_id").collect()}, key=repr)
    assert raw.appended().count() == first.count() - before.count()
    ingest.load_raw(raw, docs)
    assert raw.appended().inputFiles() == stored
    assert set(SOURCE_SCHEMAS["raw_klines"].fieldNames()) == set(first.columns)
