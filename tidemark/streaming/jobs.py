"""Structured Streaming forms of staging, collection and the daily rollup.

* Staging streams read the raw table as a file stream with its explicit schema
  and write a Parquet file sink.  The sink's commit log and the checkpoint give
  exactly-once output: a restarted query neither loses nor repeats rows.
* Collection streams dedup poll payloads against every key stored before.  Each
  micro-batch writes its documents (and its quarantined payloads) into its own
  ``batch_id`` partition with dynamic overwrite, and reads earlier documents
  only from partitions below its own id, so a replayed batch rewrites exactly
  what it wrote the first time.  Keys are never forgotten (no watermark).
* The daily stream recomputes whole days inside the one-day lookback after each
  load, in ``foreachBatch``; its writes replace days by key and are idempotent.

Every query runs with ``trigger(availableNow=True)``: it processes what has
arrived, in micro-batches, then stops; the next run resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from tidemark.operators import ingest as I
from tidemark.operators import models as M
from tidemark.plans.incremental import PartitionedTable, daily_table
from tidemark.plans.warehouse import Warehouse
from tidemark.sources import candles as C
from tidemark.sources import feeds as Fd
from tidemark.sources.schemas import CANDLE_DOC, NEWS_DOC, SOURCE_SCHEMAS
from tidemark.sources.tables import read_documents, table_path


def read_stream(spark: SparkSession, path: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, or over one Parquet file by its folder and name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(os.path.dirname(path.rstrip("/")))
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str) -> None:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# -- staging streams ------------------------------------------------------------------
def stream_to_table(source: DataFrame, target: str, checkpoint: str) -> None:
    """Append a stream to a Parquet file sink, exactly once, and stop when caught up."""
    _run(source.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)


def stream_stage_candles(spark: SparkSession, raw_path: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    raw = read_stream(spark, raw_path, SOURCE_SCHEMAS["raw_klines"], max_files_per_trigger)
    stream_to_table(M.stage_candles(raw), target, checkpoint)
    return spark.read.parquet(target).select(*M.STAGED_CANDLE_COLUMNS)


def stream_stage_news(spark: SparkSession, raw_path: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    raw = read_stream(spark, raw_path, SOURCE_SCHEMAS["raw_news"], max_files_per_trigger)
    stream_to_table(M.stage_news(raw), target, checkpoint)
    return spark.read.parquet(target).select(*M.STAGED_NEWS_COLUMNS)


def stream_enrich_news(spark: SparkSession, raw_path: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    raw = read_stream(spark, raw_path, SOURCE_SCHEMAS["raw_news"], max_files_per_trigger)
    stream_to_table(M.enrich_news(M.stage_news(raw)), target, checkpoint)
    return spark.read.parquet(target).select(*M.ENRICHED_COLUMNS)


# -- collection streams ---------------------------------------------------------------
class StreamCollection:
    """A document collection fed by a stream: seed documents plus one partition per batch."""

    def __init__(self, wh: Warehouse, name: str, schema, seed_path: str | None):
        self.wh = wh
        self.name = name
        self.schema = schema
        self.seed_path = seed_path

    def _own(self) -> DataFrame | None:
        if not self.wh.exists("collections", self.name):
            return None
        # An explicit schema also reads a collection no batch has added to yet.
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return self.wh.spark.read.schema(schema).parquet(self.wh.path("collections", self.name))

    def stored_before(self, batch_id: int) -> DataFrame:
        """Seed documents and those added by batches before ``batch_id``."""
        spark = self.wh.spark
        parts = []
        if self.seed_path:
            parts.append(read_documents(spark, self.seed_path, self.schema))
        own = self._own()
        if own is not None:
            parts.append(own.where(F.col("batch_id") < batch_id).select(*self.schema.fieldNames()))
        if not parts:
            return spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def write_batch(self, docs: DataFrame, batch_id: int) -> None:
        """Replace this batch's partition (idempotent when a batch is replayed)."""
        self.wh.overwrite_partitions(docs.withColumn("batch_id", F.lit(batch_id)),
                                     "collections", self.name, ["batch_id"])

    def added(self) -> DataFrame:
        own = self._own()
        if own is None:
            return self.wh.spark.createDataFrame([], self.schema)
        return own.select(*self.schema.fieldNames())


def _quarantine(wh: Warehouse, rejected: DataFrame, name: str, batch_id: int) -> None:
    wh.overwrite_partitions(rejected.withColumn("batch_id", F.lit(batch_id)),
                            "quarantine", name, ["batch_id"])


def candle_batch_writer(collection: StreamCollection, keys=I.CANDLE_KEY):
    """The ``foreachBatch`` function that collects candles from one batch of payloads."""
    wh = collection.wh

    def process(payloads: DataFrame, batch_id: int) -> None:
        parsed = wh.write(C.parse_candle_payloads(payloads), "staging", "stream_candle_payloads")
        _quarantine(wh, C.rejected_from_parsed(parsed), "candle_payloads", batch_id)
        candles = C.candles_from_parsed(parsed)
        stored = I.prune_to(collection.stored_before(batch_id), "open_time",
                            I.time_bounds(candles, "open_time"))
        collection.write_batch(I.candle_documents(I.dedup_candles(candles, stored, keys)), batch_id)

    return process


def news_batch_writer(collection: StreamCollection):
    """The ``foreachBatch`` function that collects entries from one batch of feed payloads."""
    wh = collection.wh

    def process(payloads: DataFrame, batch_id: int) -> None:
        parsed = wh.write(Fd.parse_feed_payloads(payloads), "staging", "stream_feed_payloads")
        _quarantine(wh, Fd.rejected_feeds(parsed), "feed_payloads", batch_id)
        entries = Fd.entries_from_items(Fd.feed_items(parsed))
        stored = collection.stored_before(batch_id)
        collection.write_batch(I.news_documents(I.dedup_news(entries, stored)), batch_id)

    return process


def stream_collect(payloads: DataFrame, process, checkpoint: str) -> None:
    _run(payloads.writeStream.foreachBatch(process), checkpoint)


# -- the daily rollup stream ----------------------------------------------------------
def lookback_cutoffs(batch_candles: DataFrame, latest_day, lookback_days: int = 1) -> DataFrame:
    """For each day a batch recomputes, the last load time whose candles count for it.

    A batch may hold several loads (distinct ``process_at``).  Taken in order,
    load k recomputes the days on or after ``m_k - lookback`` where ``m_k`` is
    the table's latest day before it: the earlier maximum, then the latest
    candle day of the loads before k.  As ``m_k`` never decreases, each day's
    final value comes from the last load whose range still reached it, so load
    k decides the days in ``[m_k - lookback, m_(k+1) - lookback)``.  Ranges are
    disjoint, and exploding them gives one (day, cutoff) row per day.
    """
    loads = batch_candles.groupBy("process_at").agg(
        F.max(F.to_date("open_time")).alias("day_max"), F.min(F.to_date("open_time")).alias("day_min"))
    in_order = Window.orderBy("process_at")
    before = F.max("day_max").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    latest = F.lit(latest_day).cast("date")
    m = loads.select("process_at", "day_max", "day_min",
                     (F.greatest(latest, before) if latest_day is not None else before).alias("m"))
    everything = Window.partitionBy()
    ranges = m.select(
        "process_at",
        F.coalesce(F.date_sub("m", lookback_days),
                   F.min("day_min").over(everything)).alias("lo"),
        F.coalesce(F.date_sub(F.lead("m").over(in_order), lookback_days + 1),
                   F.max("day_max").over(everything)).alias("hi"))
    return ranges.where(F.col("hi") >= F.col("lo")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("trade_date"),
        F.col("process_at").alias("cutoff"))


def daily_batch_writer(wh: Warehouse, table: PartitionedTable, lookback_days: int = 1):
    """The ``foreachBatch`` function that keeps the daily table current after each load."""

    def process(raw: DataFrame, batch_id: int) -> None:
        seen_all = wh.overwrite_partitions(
            M.stage_candles(raw).withColumn("batch_id", F.lit(batch_id)),
            "stg", "stream_seen_candles", ["batch_id"])
        # Only candles that form a bar move the table's latest day.
        this_batch = seen_all.where((F.col("batch_id") == batch_id) & F.col("symbol").isNotNull()
                                    & F.col("open_time").isNotNull())
        seen = seen_all.where(F.col("batch_id") <= batch_id).drop("batch_id")
        target = table.read()
        latest = None if target is None else target.agg(F.max("trade_date")).first()[0]
        cutoffs = wh.write(lookback_cutoffs(this_batch, latest, lookback_days),
                           "staging", "stream_daily_cutoffs")
        first = cutoffs.agg(F.min("trade_date")).first()[0]
        if first is None:
            return
        # The first recomputed day is a literal, so old batches' files are
        # skipped by their open-time statistics.
        candles = seen.where(F.col("open_time") >= F.lit(first).cast("timestamp_ntz"))
        counted = (candles.withColumn("trade_date", F.to_date("open_time"))
                   .join(cutoffs, "trade_date")
                   .where(F.col("process_at") <= F.col("cutoff"))
                   .drop("trade_date", "cutoff"))
        daily = M.daily_ohlcv(counted)
        if target is None:
            table.create(daily)
        else:
            table.merge(daily)

    return process


# -- jobs over a data folder ------------------------------------------------------------
def _stream_paths(spark: SparkSession, name: str) -> tuple[Warehouse, str, str]:
    wh = Warehouse.for_run(spark)
    return wh, wh.path("stream", name), wh.path("checkpoints", name)


def run_stream_stage_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw candle table as a stream until caught up; the staged table."""
    _, target, ck = _stream_paths(spark, "stg_candles")
    return stream_stage_candles(spark, table_path(source_dir, "raw_klines"), target, ck)


def run_stream_stage_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw news table as a stream until caught up; the staged table."""
    _, target, ck = _stream_paths(spark, "stg_news")
    return stream_stage_news(spark, table_path(source_dir, "raw_news"), target, ck)


def run_stream_enrich_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and enrich the raw news table as a stream; the enriched table."""
    _, target, ck = _stream_paths(spark, "news_enriched")
    return stream_enrich_news(spark, table_path(source_dir, "raw_news"), target, ck)


def run_stream_dedup_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect candles from the stored poll payloads as a stream; the documents added."""
    wh, _, ck = _stream_paths(spark, "candle_docs")
    collection = StreamCollection(wh, "candle_docs", CANDLE_DOC, table_path(source_dir, "kline_docs"))
    payloads = read_stream(spark, table_path(source_dir, "kline_payloads"),
                           SOURCE_SCHEMAS["kline_payloads"])
    stream_collect(payloads, candle_batch_writer(collection), ck)
    return collection.added()


def run_stream_dedup_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collect news from the stored feed payloads as a stream; the documents added."""
    wh, _, ck = _stream_paths(spark, "news_docs")
    collection = StreamCollection(wh, "news_docs", NEWS_DOC, table_path(source_dir, "news_docs"))
    payloads = read_stream(spark, table_path(source_dir, "rss_payloads"),
                           SOURCE_SCHEMAS["rss_payloads"])
    stream_collect(payloads, news_batch_writer(collection), ck)
    return collection.added()


def run_stream_daily_ohlcv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the daily table from the raw candle stream; the table after the last load."""
    wh, _, ck = _stream_paths(spark, "daily_ohlcv")
    table = daily_table(wh)
    raw = read_stream(spark, table_path(source_dir, "raw_klines"), SOURCE_SCHEMAS["raw_klines"])
    _run(raw.writeStream.foreachBatch(daily_batch_writer(wh, table)), ck)
    out = table.read()
    return out if out is not None else spark.createDataFrame([], M.daily_ohlcv(
        M.stage_candles(spark.createDataFrame([], SOURCE_SCHEMAS["raw_klines"]))).schema)

