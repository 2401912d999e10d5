"""Drawdowns, correlated symbols, feed coverage and sentiment words against plain Python."""

import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from helpers import rows_of
from tidemark.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
from tidemark.operators.coverage import feed_coverage, sentiment_words
from tidemark.operators.risk import drawdowns, symbol_correlation

DAY = date(2025, 1, 1)
DAILY = "symbol string, trade_date date, daily_close decimal(20,8)"


def bars(spark, closes):
    """One bar per close; None leaves the day out."""
    rows = [(s, DAY + timedelta(days=i), Decimal(str(c))) for s, some in closes.items() for i, c in enumerate(some) if c is not None]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DAILY)


def test_drawdowns_worked_by_hand(spark):
    got = drawdowns(bars(spark, {"A": [5, 5, 4, None, 2, 2, 5, 6, 3], "rising": [1, 2, 2, 3], "one": [1], "falling": [3, 0]}))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("A", date(2025, 1, 2), 5, date(2025, 1, 5), 2, date(2025, 1, 7), 60.0),
        ("A", date(2025, 1, 8), 6, date(2025, 1, 9), 3, None, 50.0),
        ("falling", date(2025, 1, 1), 3, date(2025, 1, 2), 0, None, 100.0)]


def test_drawdowns_like_plain_python(spark):
    rng = random.Random(4)
    closes = {f"S{i}": [rng.randrange(1, 8) for _ in range(60)] for i in range(5)}
    want = set()
    for symbol, c in closes.items():
        for i in range(len(c) - 1):
            if c[i] >= max(c[:i + 1]) and c[i] > c[i + 1]:
                end = next((j for j in range(i + 1, len(c)) if c[j] >= c[i]), None)
                low = min(c[i + 1:end])
                want.add((symbol, DAY + timedelta(days=i), c[i], DAY + timedelta(days=c.index(low, i + 1)), low, end and DAY + timedelta(days=end)))
    assert {tuple(r)[:6] for r in drawdowns(bars(spark, closes)).collect()} == want


def test_correlation_like_plain_python(spark):
    rng = random.Random(5)
    closes = {s: [rng.choice([None, rng.randrange(0, 90), *[rng.randrange(50, 90)] * 8]) for _ in range(50)] for s in ("a", "B", "é", "c")}
    closes |= {"flat": [7] * 50, "short": [1, 2], "twice": [None if c is None else 2 * c for c in closes["a"]]}
    change = {s: {i: c[i] / c[i - 1] - 1 for i in range(1, len(c)) if c[i] is not None and c[i - 1]} for s, c in closes.items()}
    want = {}
    for a in closes:
        for b in closes:
            days = sorted(change[a].keys() & change[b].keys())
            if a < b and len(days) > 1:
                x, y = [change[a][d] for d in days], [change[b][d] for d in days]
                want[a, b] = (len(days), None if "flat" in (a, b) else pytest.approx(np.corrcoef(x, y)[0, 1]))
    got = {(r.symbol_a, r.symbol_b): (r.days, r.correlation) for r in symbol_correlation(bars(spark, closes)).collect()}
    assert got == want and got["a", "twice"][1] <= 1


def test_polls_that_share_nothing_may_have_lost_articles(spark):
    at = [datetime(2025, 1, 1, h) for h in range(4)]
    polls = [(3, "x", at[2], ["d", "e"]), (1, "x", at[0], ["a", "b", "b", ""]), (2, "x", at[1], ["b", "c"]), (4, "x", at[2], ["e"]),
             (5, "y", at[3], ["a"]), (6, "x", at[3], [""])]
    entries = spark.createDataFrame([(i, s, t, g) for i, s, t, guids in polls for g in guids], "payload_id bigint, source string, created_at timestamp_ntz, guid string")
    want = [(1, "x", at[0], None, 2, None, None), (2, "x", at[1], at[0], 2, 1, False), (3, "x", at[2], at[1], 2, 2, True),
            (4, "x", at[2], at[2], 1, 0, False), (5, "y", at[3], None, 1, None, None)]
    assert sorted(tuple(r) for r in feed_coverage(entries).collect()) == want
    assert sorted(tuple(r) for r in feed_coverage(entries.union(entries)).collect()) == want


def tone(title):
    found = [t for t, words in (("positive", POSITIVE_WORDS), ("negative", NEGATIVE_WORDS)) if any(w in title for w in words)]
    return found[0] if found else "neutral"


def test_deciding_words_like_plain_python(spark):
    rng = random.Random(6)
    vocabulary = ["Support", "support", "rises", "RISE", "again", "drop", "Drop-down", "fallup", "crash2up", "ÉTÉup", "the", "market", "downtown", ""]
    titles = [" ".join(rng.choices(vocabulary, k=rng.randrange(5))) for _ in range(200)] + [None, "Desk adds support"]
    want = defaultdict(lambda: [0, 0])
    for title in filter(None, titles):
        runs = re.findall(r"[^\W\d_]+|[\W\d_]+", title.lower())
        for word in {r for r in runs if r.isalpha() and tone(r) != "neutral"}:
            want[word, tone(word)][0] += 1
            want[word, tone(word)][1] += tone("".join(" " if r == word else r for r in runs)) != tone(title.lower())
    news = spark.createDataFrame([(t, tone((t or "").lower())) for t in titles], "title string, sentiment string")
    assert rows_of(sentiment_words(news)) == sorted(((*k, *v) for k, v in want.items()), key=repr)
