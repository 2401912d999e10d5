"""Unpack stored RSS 2.0 responses with ``from_xml`` and an explicit schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tidemark.functions.plans import evaluated_once
from tidemark.functions.times import parse_rfc2822
from tidemark.sources.schemas import PARSED_ENTRY

MAX_ENTRIES = 50

_ITEM = T.StructType([T.StructField(n, T.StringType()) for n in
                      ["guid", "title", "link", "description", "pubDate"]]
                     + [T.StructField("category", T.ArrayType(T.StringType()))])
FEED_SCHEMA = T.StructType([
    T.StructField("channel", T.StructType([T.StructField("item", T.ArrayType(_ITEM))])),
    T.StructField("_corrupt_record", T.StringType()),
])
# Text is kept exactly as stored: no trimming, entities decoded, CDATA as is.
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
               "columnNameOfCorruptRecord": "_corrupt_record"}


def _text_after_root(body: Column) -> Column:
    """Whether anything but white space, comments and instructions follows the root element."""
    plain = F.regexp_replace(body, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>", "")
    return plain.rlike(r"(?s)</rss\s*>.*?\S")


def parse_feed_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct payload with its items and a rejection reason (NULL if accepted)."""
    p = payloads.dropDuplicates(["payload_id"])
    x = F.from_xml("body", FEED_SCHEMA, XML_OPTIONS)
    parsed = p.select("payload_id", "fetched_at", "source", evaluated_once(x).alias("_x"), _text_after_root(F.col("body")).alias("_more"))
    bad = F.col("_x").isNull() | F.col("_x._corrupt_record").isNotNull() | F.col("_more")
    return parsed.select(
        "payload_id", "fetched_at", "source",
        F.slice(F.coalesce(F.col("_x.channel.item"), F.array()), 1, MAX_ENTRIES).alias("_items"),
        F.when(bad, F.lit("malformed_xml")).alias("reason"))


def feed_items(parsed: DataFrame) -> DataFrame:
    """Raw item fields of accepted payloads, in document order."""
    return parsed.where(F.col("reason").isNull()).select(
        "payload_id", "fetched_at", "source", F.posexplode("_items").alias("position", "it"))


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def normalize_pub_date(items: DataFrame) -> DataFrame:
    """Publication time per entry: the RFC 2822 text in UTC, else the fetch time."""
    parsed = parse_rfc2822(F.col("it.pubDate"))
    return items.select(
        "payload_id", F.col("position").cast("int").alias("position"),
        F.col("it.pubDate").alias("pub_date_text"),
        F.coalesce(parsed, F.col("fetched_at")).alias("pub_date"),
        parsed.isNull().alias("used_fallback"))


def entries_from_items(items: DataFrame) -> DataFrame:
    """Feed entries with the guid fallback (guid, else link, else "") and empty-string defaults."""
    it = F.col("it")
    cats = F.filter(F.coalesce(it["category"], F.array().cast("array<string>")),
                    lambda c: c.isNotNull() & (F.trim(c) != ""))
    return items.select(
        "payload_id", F.col("position").cast("int").alias("position"),
        F.coalesce(_non_empty(it["guid"]), _non_empty(it["link"]), F.lit("")).alias("guid"),
        "source",
        F.coalesce(it["title"], F.lit("")).alias("title"),
        F.coalesce(it["link"], F.lit("")).alias("link"),
        F.coalesce(it["description"], F.lit("")).alias("description"),
        F.coalesce(parse_rfc2822(it["pubDate"]), F.col("fetched_at")).alias("pub_date"),
        cats.alias("categories"),
        F.col("fetched_at").alias("created_at")).select(*PARSED_ENTRY.fieldNames())


def rejected_feeds(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: each malformed feed payload with its reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit("news").alias("feed"), "payload_id", "fetched_at", F.col("source").alias("group_key"), "reason")


def parse_news_feed(payloads: DataFrame) -> DataFrame:
    """Entries of every well-formed feed payload, the first 50 of each (key: payload_id, position)."""
    return entries_from_items(feed_items(parse_feed_payloads(payloads)))
