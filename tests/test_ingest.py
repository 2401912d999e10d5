"""Payload parsing, rejection reasons and the rejection report on made-up payloads."""

from datetime import datetime
from tidemark.sources import feeds as Fd
from tidemark.sources.schemas import CANDLE_PAYLOAD, FEED_PAYLOAD

ROW = '[1735689600000, "1.00000000", "2.00000000", "0.50000000", "1.50000000", "10.00000000", 1735693199999, "15.00000000", 7, "4.00000000", "6.00000000", "0"]'


def _candle_payloads(spark):
    # Made-up exchange replies: good, truncated, an error object, a non-numeric price, a repeat.
    t = datetime(2025, 1, 1, 1, 0)
    bodies = [(1, f"[{ROW}]"), (2, f"[{ROW}"), (3, '{"code": -1121, "msg": "Invalid symbol."}'),
              (4, f"[{ROW.replace('2.00000000', 'abc')}]"), (1, f"[{ROW}]")]
    return spark.createDataFrame([(i, t, "korausdt", "1h", b) for i, b in bodies], CANDLE_PAYLOAD)


def _feed(spark, items_xml, fetched=datetime(2025, 1, 2, 12, 0)):
    # Made-up RSS body for the test.
    body = f"<rss><channel>{items_xml}</channel></rss>"
    return spark.createDataFrame([(7, fetched, "coinwire", body)], FEED_PAYLOAD)


def test_rfc2822_dates_convert_to_utc_or_fall_back(spark):
    items = "".join(f"<item><guid>g{i}</guid><pubDate>{d}</pubDate></item>" for i, d in enumerate([
        "Wed, 01 Jan 2025 01:00:00 +0300",    # offset east of UTC
        "  01 Jan 2025 01:00:00 -0530 ",       # no weekday, white space, offset west
        "Wed, 01 Jan 2025 01:00:00 GMT",
        "Wed, 32 Jan 2025 01:00:00 GMT",       # impossible day
        "yesterday",                           # not RFC 2822
    ])) + "<item><guid>g5</guid></item>"      # no pubDate at all
    got = {r["position"]: (r["pub_date"], r["used_fallback"])
           for r in Fd.normalize_pub_date(Fd.feed_items(Fd.parse_feed_payloads(_feed(spark, items)))).collect()}
    fetched = datetime(2025, 1, 2, 12, 0)
    assert got[0] == (datetime(2024, 12, 31, 22, 0), False)
    assert got[1] == (datetime(2025, 1, 1, 6, 30), False)
    assert got[2] == (datetime(2025, 1, 1, 1, 0), False)
    assert got[3] == (fetched, True) and got[4] == (fetched, True) and got[5] == (fetched, True)


def test_feed_entry_fallbacks_and_first_fifty(spark):
    items = ("<item><link>https://x.example/a</link><title>A &amp; B</title>"
             "<category>markets</category><category></category><category>tokens</category></item>"
             "<item><title>No id</title></item>"
             + "".join(f"<item><guid>n{i}</guid></item>" for i in range(60)))
    rows = sorted(Fd.parse_news_feed(_feed(spark, items)).collect(), key=lambda r: r["position"])
    assert len(rows) == 50
    first, second = rows[0], rows[1]
    assert first["guid"] == "https://x.example/a" and first["title"] == "A & B"
    assert first["description"] == "" and first["categories"] == ["markets", "tokens"]
    assert second["guid"] == "" and second["link"] == ""
    assert rows[49]["guid"] == "n47"
