"""Collection and load operators: dedup against stored keys, JSON envelopes, upserts.

Deduplication keeps the first arrival of each key with one grouped aggregation
(partial on the map side, so a key repeated across many overlapping polls is
combined before the shuffle) and removes stored keys with an anti-join.  No
key or id list is ever collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.sources.schemas import CANDLE_DOC, NEWS_DOC, PARSED_CANDLE, PARSED_ENTRY

CANDLE_KEY = ("symbol", "interval", "open_time")
# A key without symbol, which merges candles of different symbols at the same time.
CANDLE_KEY_WITHOUT_SYMBOL = ("interval", "open_time")
NEWS_KEY = ("guid",)
ARRIVAL = ("created_at", "payload_id", "position")

# Times in the raw JSON: ISO 8601 without zone, to the microsecond.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def first_arrivals(rows: DataFrame, keys, arrival=ARRIVAL) -> DataFrame:
    """The first row of every key in arrival order (earliest arrival tuple wins)."""
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in arrival])
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*rows.columns)


def _not_stored(batch: DataFrame, stored: DataFrame, keys) -> DataFrame:
    keys = list(keys)
    return batch.join(stored.select(*keys), keys, "left_anti")


def dedup_candles(candles: DataFrame, stored: DataFrame, keys=CANDLE_KEY) -> DataFrame:
    """Parsed candles whose key is new, first write winning.

    ``stored`` is the candle collection; only its key columns are read, and the
    caller may prune it to the batch's time range first (see ``time_bounds``).
    """
    return _not_stored(first_arrivals(candles, keys), stored, keys).select(*PARSED_CANDLE.fieldNames())


def dedup_news(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Parsed feed entries whose guid is new (exact text), first write winning."""
    return _not_stored(first_arrivals(entries, NEWS_KEY), stored, NEWS_KEY).select(*PARSED_ENTRY.fieldNames())


def time_bounds(df: DataFrame, col: str) -> tuple:
    """(min, max) of a column as driver scalars: one tiny aggregate, used to prune scans."""
    row = df.agg(F.min(col), F.max(col)).first()
    return row[0], row[1]


def prune_to(df: DataFrame, col: str, bounds: tuple) -> DataFrame:
    """Keep rows inside [lo, hi]; literal bounds reach the Parquet scan as pushed filters."""
    lo, hi = bounds
    if lo is None:
        return df.where(F.lit(False))
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def document_id(*cols: str) -> Column:
    """A new document id: ``new-`` and the SHA-256 of the natural key.

    Deterministic, so a replayed batch produces the same ids.  It never equals a
    stored id, which is hexadecimal text, and sorts after all of them.
    """
    return F.concat(F.lit("new-"), F.sha2(F.concat_ws("\u0001", *[F.col(c).cast("string") for c in cols]), 256))


def candle_documents(new_candles: DataFrame) -> DataFrame:
    """Candle documents for newly collected candles, in collection order of fields."""
    return new_candles.withColumn("_id", document_id(*CANDLE_KEY)).select(*CANDLE_DOC.fieldNames())


def news_documents(new_entries: DataFrame) -> DataFrame:
    """News documents for newly collected feed entries."""
    return new_entries.withColumn("_id", document_id("guid")).select(*NEWS_DOC.fieldNames())


def ingest_summary(candle_payloads: DataFrame, added_candles: DataFrame,
                   feed_payloads: DataFrame, added_news: DataFrame) -> DataFrame:
    """Payloads, rejections and fetched / added / skipped entries per candle series and news source.

    ``*_payloads`` are the per-payload parse results (one row per distinct
    payload with ``reason`` and its parsed rows); ``added_*`` are dedup outputs.
    """
    def per_group(parsed: DataFrame, group: Column, rows_col: str) -> DataFrame:
        n = F.when(F.col("reason").isNull(), F.size(rows_col)).otherwise(0)
        return parsed.groupBy(group.alias("group_key")).agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_payloads"),
            F.sum(n).cast("bigint").alias("fetched"))

    def added(df: DataFrame, group: Column) -> DataFrame:
        return df.groupBy(group.alias("group_key")).agg(F.count(F.lit(1)).alias("added"))

    cgroup = F.concat_ws("/", F.upper("symbol"), F.col("interval"))
    parts = []
    for feed, parsed, group, rows_col, new in [
        ("candles", candle_payloads, cgroup, "_rows", added_candles),
        ("news", feed_payloads, F.col("source"), "_items", added_news),
    ]:
        g = per_group(parsed, group, rows_col).join(
            added(new, group if feed == "news" else cgroup), "group_key", "left")
        parts.append(g.select(
            F.lit(feed).alias("feed"), "group_key", "payloads", "rejected_payloads", "fetched",
            F.coalesce("added", F.lit(0).cast("bigint")).alias("added"),
            (F.col("fetched") - F.coalesce("added", F.lit(0))).cast("bigint").alias("skipped")))
    return parts[0].unionByName(parts[1])


def to_raw_envelope(docs: DataFrame, process_at: datetime) -> DataFrame:
    """Wrap documents as (id, process_at, data) with the whole document as JSON.

    Decimals are written as exact JSON numbers, times as ISO 8601 to the
    microsecond, and NULL fields as JSON null, so reading ``data`` back with the
    document schema returns the row unchanged.  Rows without an id are dropped.
    """
    return docs.where(F.col("_id").isNotNull() & (F.col("_id") != "")).select(
        F.col("_id").alias("id"),
        F.lit(process_at).cast("timestamp_ntz").alias("process_at"),
        F.to_json(F.struct(*docs.columns), JSON_OPTIONS).alias("data"))


def extract_unloaded(docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Documents whose id is not yet in the raw table (exact text match)."""
    return docs.where(F.col("_id").isNotNull()).join(
        raw.select(F.col("id").alias("_id")), "_id", "left_anti").select(*docs.columns)


def upsert_raw(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """The raw table after an upsert: batch rows replace rows with the same id (last write wins)."""
    return raw.join(batch.select("id"), "id", "left_anti").unionByName(batch.select(*raw.columns))


def load_raw(docs: DataFrame, raw: DataFrame, process_at: datetime) -> DataFrame:
    """New envelope rows for documents not yet loaded (the increment, not the whole table)."""
    return to_raw_envelope(extract_unloaded(docs, raw), process_at)


def rejection_report(candle_parsed: DataFrame, feed_parsed: DataFrame) -> DataFrame:
    """Payloads per feed, series or source, fetch day and outcome, with each reason's share.

    ``reason`` is NULL for accepted payloads, so the accepted count and every
    rejection reason come out of one aggregation; the share is against all
    payloads of the same (feed, group, day).
    """
    candles = candle_parsed.select(
        F.lit("candles").alias("feed"),
        F.concat_ws("/", F.upper("symbol"), "interval").alias("group_key"), "fetched_at", "reason")
    feeds = feed_parsed.select(F.lit("news").alias("feed"), F.col("source").alias("group_key"),
                               "fetched_at", "reason")
    counted = candles.unionByName(feeds).groupBy(
        "feed", "group_key", F.to_date("fetched_at").alias("fetch_date"),
        F.coalesce("reason", F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("payloads"))
    per_group = Window.partitionBy("feed", "group_key", "fetch_date")
    return counted.select(
        "*", (F.col("payloads") / F.sum("payloads").over(per_group)).cast("double").alias("share"))
