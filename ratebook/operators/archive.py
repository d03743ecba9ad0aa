"""Offer price history (SCD Type 2): the snapshot intervals during which each price was valid.

The price table keeps one row per key and overwrites it. An offer has a finer grain: the key plus
type, term, region, SKU and tier. Window partitions here are bounded by the number of snapshots.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lag, lead, when

from ratebook.functions.names import folded, is_name_column
from ratebook.operators.groups import get_first_per_group
from ratebook.operators.merge import precedence_sort_keys
from ratebook.schemas import OFFER, PULL_KEY

_INTERVAL_COLUMNS = [*OFFER.names, "from_snapshot_id", "snapshot_id", "retail_price"]


def get_offer_prices(items: DataFrame) -> DataFrame:
    """Normalize offer names and deduplicate by precedence to one item per offer and snapshot."""
    normalized = items.withColumns(
        {name: folded(name) for name in filter(is_name_column, OFFER.names)}
    )
    return get_first_per_group(
        normalized, [*OFFER.names, "snapshot_id"], precedence_sort_keys()
    )


def extend_price_intervals(
    open_intervals: DataFrame, offer_prices: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Return the intervals obtained by extending `open_intervals` with `get_offer_prices` output.

    `timeline` holds the pulls in `offer_prices` and the pull in which each currency's intervals were
    last seen. An interval closes at the first snapshot in which its offer is repriced or missing.
    """
    next_snapshot_id = lead("snapshot_id").over(
        Window.partitionBy("currency_code").orderBy(PULL_KEY)
    )
    transitions = timeline.select(*PULL_KEY, next_snapshot_id.alias("to_snapshot_id"))
    observations = (
        open_intervals.withColumnRenamed("last_snapshot_id", "snapshot_id")
        .select(_INTERVAL_COLUMNS)
        .union(
            offer_prices.withColumn("from_snapshot_id", col("snapshot_id")).select(
                _INTERVAL_COLUMNS
            )
        )
        .join(broadcast(transitions), PULL_KEY)
    )
    offer_window = Window.partitionBy(OFFER.names).orderBy("snapshot_id")
    end_reason = (
        when(isnull("to_snapshot_id"), None)
        .when(
            ~lead("snapshot_id").over(offer_window).eqNullSafe(col("to_snapshot_id")),
            "unlisted",
        )
        .when(
            ~lead("retail_price").over(offer_window).eqNullSafe(col("retail_price")),
            "repriced",
        )
    )
    interval_start = when(
        lag("is_last", default=True).over(offer_window), col("from_snapshot_id")
    )
    return (
        observations.withColumn("end_reason", end_reason)
        .withColumn("is_last", isnotnull("end_reason") | isnull("to_snapshot_id"))
        .withColumn("opening", interval_start)
        .withColumn("from_snapshot_id", F.max("opening").over(offer_window))
        .filter("is_last")
        .drop("is_last", "opening")
        .withColumnRenamed("snapshot_id", "last_snapshot_id")
    )
