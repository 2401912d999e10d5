"""Collection and load jobs: payloads -> documents -> raw envelopes.

* collect: parse stored poll responses, quarantine bad payloads, drop keys the
  collection already holds, append the new documents, write an ingest summary;
* load: move documents not yet in a raw table into it as JSON envelopes;
* upsert: reload documents into a raw table, replacing rows by id.

Every step that both reads and extends a table materialises its batch first, so
the write never depends on a lazy read of the table it changes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import ingest as I
from tidemark.operators.coverage import feed_coverage
from tidemark.plans.warehouse import Warehouse
from tidemark.sources import candles as C
from tidemark.sources import feeds as Fd
from tidemark.sources.schemas import CANDLE_DOC, NEWS_DOC, RAW_ENVELOPE
from tidemark.sources.tables import read_source, table_path

# Default batch time of a load: after every stored load of the sample data.
DEFAULT_BATCH_TIME = datetime(2025, 4, 1, 0, 0, 0)


class GrowingTable:
    """A stored table, read in place, plus the rows this warehouse appended to it.

    Only new rows are ever written, so a load costs what it adds and not what is stored.
    """

    layer = "tables"

    def __init__(self, warehouse: Warehouse, name: str, schema, seed_path: str | None = None):
        self.warehouse = warehouse
        self.name = name
        self.schema = schema
        self.seed_path = seed_path

    def read(self) -> DataFrame:
        if self.seed_path is None:
            return self.appended()
        stored = self.warehouse.spark.read.schema(self.schema).parquet(self.seed_path)
        own = self.warehouse.read_or_none(self.layer, self.name, self.schema)
        return stored if own is None else stored.unionByName(own)

    def append(self, rows: DataFrame) -> None:
        self.warehouse.write(rows, self.layer, self.name, mode="append")

    def appended(self) -> DataFrame:
        own = self.warehouse.read_or_none(self.layer, self.name, self.schema)
        return own if own is not None else self.warehouse.spark.createDataFrame([], self.schema)


class DocumentCollection(GrowingTable):
    """A collection of candle or news documents, each with the time it was stored."""

    layer = "collections"

    def append(self, rows: DataFrame, stored_at: datetime | None = None) -> None:
        """Add documents; a missing created_at becomes ``stored_at``, by default the current time."""
        now = F.lit(stored_at or datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
        super().append(rows.withColumn("created_at", F.coalesce("created_at", now)))


class RawTable(GrowingTable):
    """A table of documents wrapped as JSON envelopes."""

    layer = "raw"

    def __init__(self, warehouse: Warehouse, name: str, seed_path: str | None = None):
        super().__init__(warehouse, name, RAW_ENVELOPE, seed_path)

    @property
    def _reloaded(self) -> str:
        return f"{self.name}_reloaded"

    def read(self) -> DataFrame:
        """All rows; reloaded ones replace others of the same id."""
        reloaded = self.warehouse.read_or_none(self.layer, self._reloaded, self.schema)
        return super().read() if reloaded is None else I.upsert_raw(super().read(), reloaded)

    def upsert(self, rows: DataFrame) -> None:
        """Add rows, replacing those of the same id.  Only earlier reloads are rewritten, never the table."""
        batch = _materialize(self.warehouse, rows, f"{self.name}_upsert")
        earlier = self.warehouse.read_or_none(self.layer, self._reloaded, self.schema)
        self.warehouse.replace(batch if earlier is None else I.upsert_raw(earlier, batch), self.layer, self._reloaded)


def _materialize(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once and continue from the files (cuts lineage)."""
    return wh.write(df, "staging", name)


# -- collect ---------------------------------------------------------------------------
def collect_candles(payloads: DataFrame, collection: DocumentCollection, keys=I.CANDLE_KEY) -> DataFrame:
    """Append new candle documents from stored poll responses; return this batch's documents.

    Stored keys are read only for the batch's open-time range, which becomes a
    pushed-down filter on the collection scan.  A replay finds every key stored
    and appends nothing.
    """
    wh = collection.warehouse
    parsed = _materialize(wh, C.parse_candle_payloads(payloads), "candle_payloads_parsed")
    wh.write(C.rejected_from_parsed(parsed), "quarantine", "candle_payloads", mode="append")
    candles = C.candles_from_parsed(parsed)
    stored = I.prune_to(collection.read(), "open_time", I.time_bounds(candles, "open_time"))
    new = _materialize(wh, I.candle_documents(I.dedup_candles(candles, stored, keys)), "candle_batch")
    summary = I.ingest_summary(parsed, new, _empty_feed_payloads(wh.spark), _empty_entries(wh.spark))
    wh.write(summary.where(F.col("feed") == "candles"), "monitoring", "ingest_summary", mode="append")
    if not new.isEmpty():
        collection.append(new)
    return new


def collect_news(payloads: DataFrame, collection: DocumentCollection) -> DataFrame:
    """Append new news documents from stored feed responses; return this batch's documents."""
    wh = collection.warehouse
    parsed = _materialize(wh, Fd.parse_feed_payloads(payloads), "feed_payloads_parsed")
    wh.write(Fd.rejected_feeds(parsed), "quarantine", "feed_payloads", mode="append")
    entries = Fd.entries_from_items(Fd.feed_items(parsed))
    new = _materialize(wh, I.news_documents(I.dedup_news(entries, collection.read())), "news_batch")
    summary = I.ingest_summary(_empty_candle_payloads(wh.spark), _empty_candles(wh.spark), parsed, new)
    wh.write(summary.where(F.col("feed") == "news"), "monitoring", "ingest_summary", mode="append")
    if not new.isEmpty():
        collection.append(new)
    return new


def _empty_candle_payloads(spark):
    return spark.createDataFrame([], "payload_id bigint, symbol string, interval string, reason string, "
                                     "_rows array<int>")


def _empty_candles(spark):
    return spark.createDataFrame([], "symbol string, interval string")


def _empty_feed_payloads(spark):
    return spark.createDataFrame([], "payload_id bigint, source string, reason string, _items array<int>")


def _empty_entries(spark):
    return spark.createDataFrame([], "source string")


# -- load ------------------------------------------------------------------------------
def load_raw(raw: RawTable, docs: DataFrame, process_at: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Add documents not yet loaded to the raw table; return the table.

    The unloaded ids come from an anti-join on the executors.  The table gets no file when
    nothing is new.
    """
    batch = _materialize(raw.warehouse, I.load_raw(docs, raw.read(), process_at), f"{raw.name}_batch")
    if not batch.isEmpty():
        raw.append(batch)
    return raw.read()


def upsert_raw_table(wh: Warehouse, name: str, raw: DataFrame, docs: DataFrame,
                     process_at: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Write the raw table with every document reloaded, replacing rows by id (last write wins)."""
    batch = _materialize(wh, I.to_raw_envelope(docs, process_at), f"{name}_upsert_batch")
    return wh.write(I.upsert_raw(raw, batch), "raw", name)


# -- jobs of (spark, data folder) -------------------------------------------------------
def _payload_parse_job(spark, source_dir, parse, rejected, name):
    wh = Warehouse.for_run(spark)
    parsed = _materialize(wh, parse(read_source(spark, source_dir, name)), f"{name}_parsed")
    wh.write(rejected(parsed), "quarantine", name, mode="append")
    return parsed


def run_parse_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed candle rows of every accepted candle payload; rejected payloads are quarantined."""
    parsed = _payload_parse_job(spark, source_dir, C.parse_candle_payloads, C.rejected_from_parsed,
                                "kline_payloads")
    return C.candles_from_parsed(parsed)


def run_parse_news_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries of every well-formed feed payload; malformed feeds are quarantined as warnings."""
    parsed = _payload_parse_job(spark, source_dir, Fd.parse_feed_payloads, Fd.rejected_feeds, "rss_payloads")
    return Fd.entries_from_items(Fd.feed_items(parsed))


def run_normalize_pub_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC publication time of every feed entry, with the fetch-time fallback flagged."""
    parsed = Fd.parse_feed_payloads(read_source(spark, source_dir, "rss_payloads"))
    return Fd.normalize_pub_date(Fd.feed_items(parsed))


def run_dedup_candles(spark: SparkSession, source_dir: str, keys=I.CANDLE_KEY) -> DataFrame:
    """Parsed candles whose key is not stored yet, first arrival winning."""
    candles = C.parse_candles(read_source(spark, source_dir, "kline_payloads"))
    return I.dedup_candles(candles, read_source(spark, source_dir, "kline_docs"), keys)


def run_dedup_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed feed entries whose guid is not stored yet, first arrival winning."""
    entries = Fd.parse_news_feed(read_source(spark, source_dir, "rss_payloads"))
    return I.dedup_news(entries, read_source(spark, source_dir, "news_docs"))


def run_ingest_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payloads, rejections and fetched / added / skipped entries per series and source."""
    wh = Warehouse.for_run(spark)
    cp = _materialize(wh, C.parse_candle_payloads(read_source(spark, source_dir, "kline_payloads")), "cp")
    fp = _materialize(wh, Fd.parse_feed_payloads(read_source(spark, source_dir, "rss_payloads")), "fp")
    added_c = I.dedup_candles(C.candles_from_parsed(cp), read_source(spark, source_dir, "kline_docs"))
    added_n = I.dedup_news(Fd.entries_from_items(Fd.feed_items(fp)), read_source(spark, source_dir, "news_docs"))
    return I.ingest_summary(cp, added_c, fp, added_n)


def run_read_candle_docs(spark: SparkSession, source_dir: str, symbol: str = "KORAUSDT",
                         interval: str = "1m", start: datetime | None = None,
                         end: datetime | None = None) -> DataFrame:
    """Stored candle documents of one symbol and interval in [start, end)."""
    cond = (F.col("symbol") == symbol) & (F.col("interval") == interval)
    if start is not None:
        cond = cond & (F.col("open_time") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("open_time") < F.lit(end))
    return read_source(spark, source_dir, "kline_docs").where(cond)


def run_to_raw_envelope(spark: SparkSession, source_dir: str,
                        process_at: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """Every candle document wrapped as a raw envelope row."""
    return I.to_raw_envelope(read_source(spark, source_dir, "kline_docs"), process_at)


def run_extract_unloaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candle documents not yet in the raw candle table."""
    return I.extract_unloaded(read_source(spark, source_dir, "kline_docs"),
                              read_source(spark, source_dir, "raw_klines"))


def run_upsert_raw(spark: SparkSession, source_dir: str,
                   process_at: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The raw candle table after reloading every candle document."""
    wh = Warehouse.for_run(spark)
    return upsert_raw_table(wh, "raw_klines", read_source(spark, source_dir, "raw_klines"),
                            read_source(spark, source_dir, "kline_docs"), process_at)


def _load_job(spark, source_dir, docs_name, raw_name, process_at):
    raw = RawTable(Warehouse.for_run(spark), raw_name, table_path(source_dir, raw_name))
    return load_raw(raw, read_source(spark, source_dir, docs_name), process_at)


def run_load_raw_klines(spark: SparkSession, source_dir: str,
                        process_at: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The raw candle table after loading every unloaded candle document."""
    return _load_job(spark, source_dir, "kline_docs", "raw_klines", process_at)


def run_load_raw_news(spark: SparkSession, source_dir: str,
                      process_at: datetime = DEFAULT_BATCH_TIME) -> DataFrame:
    """The raw news table after loading every unloaded news document."""
    return _load_job(spark, source_dir, "news_docs", "raw_news", process_at)


def run_collect_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    """New candle documents collected from the stored poll responses."""
    wh = Warehouse.for_run(spark)
    coll = DocumentCollection(wh, "kline_docs", CANDLE_DOC, table_path(source_dir, "kline_docs"))
    collect_candles(read_source(spark, source_dir, "kline_payloads"), coll)
    return coll.appended()


def run_collect_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """New news documents collected from the stored feed responses."""
    wh = Warehouse.for_run(spark)
    coll = DocumentCollection(wh, "news_docs", NEWS_DOC, table_path(source_dir, "news_docs"))
    collect_news(read_source(spark, source_dir, "rss_payloads"), coll)
    return coll.appended()


def run_feed_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Polls of each news feed beside the ones before, with possible losses between them."""
    return feed_coverage(Fd.parse_news_feed(read_source(spark, source_dir, "rss_payloads")))


def run_payload_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted and rejected poll and feed payloads per series or source, day and reason."""
    return I.rejection_report(
        C.parse_candle_payloads(read_source(spark, source_dir, "kline_payloads")),
        Fd.parse_feed_payloads(read_source(spark, source_dir, "rss_payloads")))
