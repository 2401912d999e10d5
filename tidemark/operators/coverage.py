"""What news collection may have missed, and which words decide an article's sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions.plans import evaluated_once
from tidemark.functions.text import sentiment


def feed_coverage(entries: DataFrame) -> DataFrame:
    """Each poll of a feed beside the one before: how many entries are new, and whether all are.

    Takes the entries of parsed feeds.  Where no entry was there before, older ones may have left
    the feed between the polls.  Entries without a guid are ignored.  A poll holds at most a
    feed's page of guids, so they are compared as one array per poll.
    """
    polls = entries.where("guid <> ''").groupBy("payload_id", "source", F.col("created_at").alias("fetched_at")).agg(
        F.collect_set("guid").alias("guids"))
    order = Window.partitionBy("source").orderBy("fetched_at", "payload_id")
    polls = polls.select("*", F.lag("fetched_at").over(order).alias("previous_fetched_at"), F.lag("guids").over(order).alias("before"))
    known = F.col("before").isNotNull()
    new = F.when(known, F.size(F.array_except("guids", "before")).cast("bigint"))
    return polls.select(
        "payload_id", "source", "fetched_at", "previous_fetched_at", F.size("guids").cast("bigint").alias("entries"),
        new.alias("new_entries"), F.when(known, new == F.size("guids")).alias("possible_loss"))


def sentiment_words(news: DataFrame) -> DataFrame:
    """Words that carry a sentiment, the articles they occur in, and those whose sentiment hangs on them alone.

    Takes enriched news.  Keywords consist of letters, so each lies within one word, and an
    article's sentiment hangs on a word when no other word of the title has that sentiment.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(r"\p{L}+"), F.lit(0)))
    toned = F.filter(F.transform(words, lambda w: F.struct(w.alias("word"), sentiment(w).alias("tone"))), lambda w: w["tone"] != "neutral")
    titles = news.where("title IS NOT NULL").select("sentiment", evaluated_once(toned).alias("words"))
    same = F.size(F.filter("words", lambda w: w["tone"] == F.col("sentiment")))
    return titles.select("sentiment", same.alias("same"), F.explode("words").alias("w")).groupBy("w.word", F.col("w.tone").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("articles"), F.count_if((F.col("w.tone") == F.col("sentiment")) & (F.col("same") == 1)).alias("deciding_articles"))
