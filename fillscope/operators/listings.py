"""Joins against the listing reference data, and checks on it.

The reference data is a dimension (one row per listing, tens of thousands of rows
at most), so Spark's size-checked planning broadcasts it; when a reference table
is larger than the broadcast threshold the same plan falls back to a shuffle join.
No join here de-duplicates the dimension: an ISIN with two listings repeats the
fills that join on it, which is what the report is defined to do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillscope.operators.validation import duplicate_values


def _refuse_clashes(df: DataFrame, added: Iterable[str]) -> None:
    clashes = [c for c in added if c in df.columns]
    if clashes:
        raise ValueError(f"input already has columns the join would add: {clashes}")


def attach_listing(executions: DataFrame, refdata: DataFrame) -> DataFrame:
    """Left-join fills to listings by ISIN, null matching null.

    Adds ``primary_ticker`` and ``primary_mic``; a fill whose ISIN has two listings
    appears once per listing, a fill with no listing once with both null.
    """
    added = ("primary_ticker", "primary_mic")
    _refuse_clashes(executions, added)
    listings = refdata.select(F.col("isin").alias("_listing_isin"), *added)
    joined = executions.join(
        listings, executions["isin"].eqNullSafe(listings["_listing_isin"]), "left"
    )
    return joined.select(*executions.columns, *added)


def attach_instrument(marketdata: DataFrame, refdata: DataFrame) -> DataFrame:
    """Left-join quote updates to listings where ``listing_id`` equals ``id``.

    Adds the listing's ``isin``, ``id``, ``currency`` and ``primary_ticker``; the quote
    keeps its own ``primary_mic``. An unknown listing gives nulls.
    """
    added = ("isin", "id", "currency", "primary_ticker")
    _refuse_clashes(marketdata, added)
    listings = refdata.select(*added)
    joined = marketdata.join(listings, marketdata["listing_id"] == listings["id"], "left")
    return joined.select(*marketdata.columns, *added)


def attach_isin(marketdata: DataFrame, refdata: DataFrame) -> DataFrame:
    """Quote updates with the ISIN of their listing (null when the listing is unknown)."""
    _refuse_clashes(marketdata, ("isin",))
    listings = refdata.select(F.col("id").alias("_listing_id"), "isin")
    joined = marketdata.join(
        listings, marketdata["listing_id"] == listings["_listing_id"], "left"
    )
    return joined.select(*marketdata.columns, "isin")


def duplicate_listing_isins(refdata: DataFrame) -> DataFrame:
    """ISINs carried by two or more listings (null included); these repeat fills."""
    return duplicate_values(refdata, ["isin"], "num_listings")


def unknown_quote_listings(marketdata: DataFrame, refdata: DataFrame) -> DataFrame:
    """Listing ids that quote updates name but the reference data lacks, with row counts.

    Counts are combined per task before the shuffle, so the anti join sees one row per
    listing rather than one per quote.
    """
    counts = marketdata.groupBy("listing_id").agg(F.count(F.lit(1)).alias("num_quotes"))
    known = refdata.select(F.col("id").alias("listing_id"))
    return counts.join(known, "listing_id", "left_anti")


# DuckDB SQL stating what the reference-data queries return.

JOIN_TRADE_REFDATA_SQL = """SELECT e.*, r.primary_ticker AS primary_ticker, r.primary_mic AS primary_mic
FROM executions e LEFT JOIN refdata r ON e.isin IS NOT DISTINCT FROM r.isin"""

ENRICH_QUOTES_SQL = """SELECT q.*, r.isin AS isin, r.id AS id, r.currency AS currency,
       r.primary_ticker AS primary_ticker
FROM marketdata q LEFT JOIN refdata r ON q.listing_id = r.id"""

DUPLICATE_LISTING_ISINS_SQL = """SELECT isin AS isin, count(*) AS num_listings
FROM refdata GROUP BY 1 HAVING count(*) > 1"""

UNKNOWN_QUOTE_LISTINGS_SQL = """SELECT listing_id, count(*) AS num_quotes
FROM marketdata q
WHERE NOT EXISTS (SELECT 1 FROM refdata r WHERE r.id = q.listing_id)
GROUP BY listing_id"""
