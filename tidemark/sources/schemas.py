"""Explicit schemas of every stored table.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)
VOLUME_SUM = T.DecimalType(30, 8)
NTZ = T.TimestampNTZType()


def _s(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eight price and volume fields of a candle, in document order.
CANDLE_NUMBERS = [
    "open", "high", "low", "close", "volume", "quote_asset_volume",
    "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
]

CANDLE_DOC = _s([
    ("_id", T.StringType()), ("symbol", T.StringType()), ("interval", T.StringType()),
    ("open_time", NTZ), ("close_time", NTZ),
    ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE), ("volume", PRICE),
    ("quote_asset_volume", PRICE), ("number_of_trades", T.IntegerType()),
    ("taker_buy_base_asset_volume", PRICE), ("taker_buy_quote_asset_volume", PRICE),
    ("created_at", NTZ),
])

NEWS_DOC = _s([
    ("_id", T.StringType()), ("guid", T.StringType()), ("source", T.StringType()),
    ("title", T.StringType()), ("link", T.StringType()), ("description", T.StringType()),
    ("pub_date", NTZ), ("categories", T.ArrayType(T.StringType())), ("created_at", NTZ),
])

RAW_ENVELOPE = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("process_at", NTZ, True),
    T.StructField("data", T.StringType(), True),
])

CANDLE_PAYLOAD = _s([
    ("payload_id", T.LongType()), ("fetched_at", NTZ), ("symbol", T.StringType()),
    ("interval", T.StringType()), ("body", T.StringType()),
])

FEED_PAYLOAD = _s([
    ("payload_id", T.LongType()), ("fetched_at", NTZ), ("source", T.StringType()),
    ("body", T.StringType()),
])

# The stored tables this project reads, by name.
SOURCE_SCHEMAS = {
    "kline_payloads": CANDLE_PAYLOAD,
    "kline_docs": CANDLE_DOC,
    "raw_klines": RAW_ENVELOPE,
    "rss_payloads": FEED_PAYLOAD,
    "news_docs": NEWS_DOC,
    "raw_news": RAW_ENVELOPE,
}

# A parsed candle: the document fields plus where it came from.
PARSED_CANDLE = _s([("payload_id", T.LongType()), ("position", T.IntegerType())]
                   + [(f.name, f.dataType) for f in CANDLE_DOC.fields if f.name != "_id"])

PARSED_ENTRY = _s([
    ("payload_id", T.LongType()), ("position", T.IntegerType()), ("guid", T.StringType()),
    ("source", T.StringType()), ("title", T.StringType()), ("link", T.StringType()),
    ("description", T.StringType()), ("pub_date", NTZ),
    ("categories", T.ArrayType(T.StringType())), ("created_at", NTZ),
])
