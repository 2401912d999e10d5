"""tidemark: market-price and news analytics as Spark DataFrame jobs.

The package turns stored exchange candle polls and RSS feed polls into
documents, loads them into a raw JSON layer, and builds typed staging
tables, daily OHLCV bars, enriched news and two marts (market overview and
news impact).  Data-quality checks and anomaly detection gate each layer,
and analysis queries read the marts.

Modules:

* ``tidemark.sources``    - table schemas, readers, payload parsers, JSON envelopes
* ``tidemark.functions``  - column expressions (exact rounding, dates, sentiment)
* ``tidemark.operators``  - DataFrame-to-DataFrame operators (models, dedup,
  incremental maintenance, checks, analyses)
* ``tidemark.plans``      - jobs that read tables, run operators and write layers
* ``tidemark.streaming``  - Structured Streaming forms of the loaders and models
"""

__version__ = "0.1.0"
