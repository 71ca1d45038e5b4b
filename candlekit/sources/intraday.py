"""Stored vendor JSON payloads flattened into typed candles.

Each payload maps candle times ``yyyy-MM-dd HH:mm:ss`` to an object of text fields
``1. open`` ... ``5. volume``. Parsing runs in the JVM with ``from_json``, first the document, then each
entry on its own, so a notice among the candles costs nothing but itself. A truncated
document parses to NULL and gives no rows. Entries whose key is not a valid time are skipped; a field that is
missing, empty, ``None`` or not a number becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_double, parse_long

PAYLOAD_TYPE = "map<string, string>"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FIELDS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close", "volume": "5. volume"}
TIME_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def flatten_intraday(payloads: DataFrame) -> DataFrame:
    """One candle row per valid entry of each payload, without deduplication.

    Output: payload_id, symbol, timestamp, open, high, low, close, volume (plus the
    payload's ``fetched_at`` when present, for choosing between fetches).
    """
    extra = ["fetched_at"] if "fetched_at" in payloads.columns else []
    parsed = payloads.select(
        "payload_id", "symbol", *extra, F.from_json("payload", PAYLOAD_TYPE).alias("_doc")
    )
    entries = parsed.select(
        "payload_id", "symbol", *extra, F.explode("_doc").alias("_key", "_value")
    ).withColumn("_fields", F.from_json("_value", PAYLOAD_TYPE))
    key = F.col("_key")

    def part(start: int, length: int):
        return F.substring(key, start, length).cast("int")

    ts = F.when(
        key.rlike(TIME_KEY),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )
    typed = entries.select(
        "payload_id", "symbol", *extra,
        ts.alias("timestamp"),
        *[
            (parse_long if name == "volume" else parse_double)(F.col("_fields")[field]).alias(name)
            for name, field in FIELDS.items()
        ],
    )
    return typed.where(F.col("timestamp").isNotNull())


def payloads_without_candles(payloads: DataFrame, flat: DataFrame | None = None) -> DataFrame:
    """The payloads that give no candle: NULL, unparsable, or with no valid entry.

    ``flat`` may pass the payloads' candles if they are stored already.
    """
    given = (flatten_intraday(payloads) if flat is None else flat).select("payload_id").distinct()
    return payloads.select("payload_id", "symbol", "month").join(given, "payload_id", "left_anti")


def payload_winners(flat: DataFrame) -> DataFrame:
    """One candle per (symbol, timestamp): the latest fetch, then the highest payload id,
    as a feed batch (``received_at`` = fetched_at, ``batch_id`` = payload_id)."""
    return flat.select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume",
        F.col("payload_id").alias("batch_id"), F.col("fetched_at").alias("received_at"),
    )
