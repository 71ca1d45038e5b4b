"""Readers and writers: Parquet tables, listing CSV, vendor JSON, stored pages, JDBC,
the candle lake, the ingest checkpoint and the message outbox."""
