"""Exact round trips and brute-force versions of the collection and load steps."""

from datetime import datetime

from pyspark.sql import functions as F

from helpers import rows_of
from tidemark.operators import ingest as I
from tidemark.operators import models as M
from tidemark.sources.schemas import RAW_ENVELOPE
from tidemark.sources.tables import read_source

BATCH = datetime(2025, 4, 1)


def test_candle_documents_survive_the_envelope_exactly(spark, small):
    docs = read_source(spark, small, "kline_docs")
    staged = M.stage_candles(I.to_raw_envelope(docs, BATCH))
    back = staged.select(F.col("binance_id").alias("_id"), "symbol", "interval", "open_time", "close_time",
                         F.col("open_price").alias("open"), F.col("high_price").alias("high"),
                         F.col("low_price").alias("low"), F.col("close_price").alias("close"),
                         "volume", "quote_asset_volume", "number_of_trades",
                         "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "created_at")
    assert rows_of(back) == rows_of(docs.select(*back.columns))


def test_news_documents_survive_the_envelope_exactly(spark, small):
    docs = read_source(spark, small, "news_docs")
    staged = M.stage_news(I.to_raw_envelope(docs, BATCH))
    back = staged.select(F.col("news_id").alias("_id"), *[c for c in docs.columns if c != "_id"])
    assert rows_of(back) == rows_of(docs.select(*back.columns))


def test_upsert_replaces_by_id_and_inserts_new_ids(spark):
    t0, t1 = datetime(2025, 1, 1), datetime(2025, 1, 2)
    raw = spark.createDataFrame([("a", t0, "{}"), ("b", t0, "{}")], RAW_ENVELOPE)
    batch = spark.createDataFrame([("b", t1, '{"x": 1}'), ("c", t1, "{}")], RAW_ENVELOPE)
    got = {r["id"]: (r["process_at"], r["data"]) for r in I.upsert_raw(raw, batch).collect()}
    assert got == {"a": (t0, "{}"), "b": (t1, '{"x": 1}'), "c": (t1, "{}")}
