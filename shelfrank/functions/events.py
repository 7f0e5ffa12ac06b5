"""Column expressions for the click log."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, floor, try_divide

# Event types recorded by the shop, from weakest to strongest signal. Values are matched exactly.
VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"
POSITIVE_EVENTS = (VIEW, CART, PURCHASE)
STRONG_EVENTS = (CART, PURCHASE)

DAY_MS = 86_400_000


def is_event(*event_types: str) -> Column:
    """Return whether ``event`` is one of the given types, or null if ``event`` is null."""
    return col("event").isin(*event_types)


def ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '0.001' SECOND") * epoch_ms
    )


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(epoch_ms / DAY_MS).cast("int"))


def buy_rate(buys: Column | str, views: Column | str) -> Column:
    """Return unsmoothed purchases per view. The rate can exceed 1 and is null when there are no views."""
    return try_divide(buys, views)
