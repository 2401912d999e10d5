"""Keyword sentiment of headlines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

# Headline keywords that mark an article positive, checked first.
POSITIVE_WORDS = ("bull", "bullish", "surge", "rally", "gain", "up", "rise", "positive")
# Headline keywords that mark an article negative when no positive one matched.
NEGATIVE_WORDS = ("bear", "bearish", "crash", "fall", "drop", "down", "decline", "negative")


def _contains_any(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def sentiment(title: Column, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> Column:
    """positive / negative / neutral by substring match on the lower-cased title.

    Matching is deliberately unanchored ("support" contains "up"), positive wins,
    and a NULL title is neutral.
    """
    t = F.lower(title)
    return (F.when(_contains_any(t, positive), F.lit("positive"))
            .when(_contains_any(t, negative), F.lit("negative"))
            .otherwise(F.lit("neutral")))
