"""The vendor listing CSV and the symbol universe drawn from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default universe: these exchanges and asset types, matched exactly.
DEFAULT_EXCHANGES = ["NASDAQ", "NYSE", "NYSE ARCA"]
DEFAULT_ASSET_TYPES = ["Stock", "ETF"]


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing CSV with a header; every column is text, spaces kept.

    Columns are found by header name, so their order in the file does not matter.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .csv(path)
    )


def filter_universe(
    listing: DataFrame,
    exchanges: Sequence[str] | None = None,
    asset_types: Sequence[str] | None = None,
) -> DataFrame:
    """Symbols listed on one of ``exchanges`` with one of ``asset_types``.

    Matching is exact (case and spaces count), duplicates are kept, an empty list
    matches nothing and a NULL value never matches.
    """
    ex = list(DEFAULT_EXCHANGES if exchanges is None else exchanges)
    at = list(DEFAULT_ASSET_TYPES if asset_types is None else asset_types)
    if not ex or not at:
        return listing.select("symbol").limit(0)
    ok = F.col("exchange").isin(ex) & F.col("assetType").isin(at)
    return listing.where(F.coalesce(ok, F.lit(False))).select("symbol")


def write_listing_csv(listing: DataFrame, path: str) -> None:
    """Write a listing as one CSV file with a header, every field quoted and outer
    spaces kept (Spark's CSV writer trims them unless told otherwise)."""
    (
        listing.coalesce(1).write.mode("overwrite")
        .option("header", "true").option("quoteAll", "true").option("escape", '"')
        .option("emptyValue", '""').option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
