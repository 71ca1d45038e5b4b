"""candlekit: market-data analytics on Spark.

Minute candles for US stocks and ETFs are ingested, stored, rolled up into bars and
screened for unusual volume, price bands, opening gaps and sustained MACD crossovers.
Every operator is a DataFrame transform over all symbols at once; jobs that maintain
tables write Parquet and read the result back.

Subpackages:

- ``functions``: column expressions (sessions, calendars, exact rounding, HTML text).
- ``sources``: readers and writers (Parquet tables, listing CSV, vendor JSON, stored
  pages, JDBC, the candle lake, the ingest checkpoint, the message outbox).
- ``operators``: volume analytics, bars, indicators, screens, candle maintenance,
  signals, holdings and reports.
- ``plans``: end-to-end jobs that read a folder of tables and run one analysis.
- ``streaming``: Structured Streaming ingest and live aggregates.
"""

__version__ = "0.1.0"
