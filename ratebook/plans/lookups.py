"""Efficient price lookups by region, service, product, SKU and start date.

The price table is sorted by currency and meter, so any other predicate needs a full scan. A second
copy is therefore Z-ordered on these five columns, letting Parquet skip the files, row groups and
pages whose min/max range cannot match. Filtering on several columns compounds the data skipping.

Names are compared after normalization, which Parquet cannot do. The copy therefore stores a hash of
each normalized name, used both as its Z-order coordinate and as a lookup's first filter. It also
stores the start date as a number, because Spark does not push TIMESTAMP_NTZ predicates to Parquet.

All currencies share one Z-order curve, which gives finer clustering than one curve per currency.
After a load, the copy still serves the currencies that the load did not change.
"""

import operator
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    percentile_approx,
    shiftright,
    shiftrightunsigned,
)

from ratebook.functions.names import folded, matches_name
from ratebook.functions.times import epoch_micros, time_literal, time_sql
from ratebook.functions.z_order import z_value
from ratebook.operators.prices import filter_by_currency, filter_by_meter
from ratebook.schemas import CLUSTERING_NAME_COLUMNS, PRICE_KEY, RETAIL_PRICES_SCHEMA
from ratebook.sources.copies import CopyState
from ratebook.sources.store import PriceStore

_COORDINATE_BITS = 12


class PriceFilter(NamedTuple):
    """Filter conditions for price rows; fields set to None are ignored.

    Name matching ignores case and trailing spaces. The start date must fall between `starts_from`
    (inclusive) and `starts_before` (exclusive).
    """

    arm_region_name: str | None = None
    service_family: str | None = None
    service_name: str | None = None
    product_name: str | None = None
    sku_name: str | None = None
    starts_from: datetime | None = None
    starts_before: datetime | None = None
    currency: str | None = None
    meter_id: str | None = None


def cluster_prices(store: PriceStore) -> None:
    """Rebuild the clustered copy of the price table if it is missing or stale."""
    store.write_seeds("retail_prices")
    state = CopyState(store.clustered_prices, store.prices)
    if state.behind:
        store.clustered_prices.replace(_apply_z_order(state.prices()))
        state.record_refresh()


def is_clustered(store: PriceStore) -> bool:
    """Return whether the store has an up-to-date clustered copy of its prices."""
    return (
        store.prices.is_written()
        and not CopyState(store.clustered_prices, store.prices).behind
    )


def find_prices(store: PriceStore, price_filter: PriceFilter) -> DataFrame:
    """Return the matching price rows across all versions.

    Reads the base price table for single-meter lookups, which are cheapest there, and for
    currencies whose clustered copy is missing or stale. The result is the same either way.
    """
    filter_values = {
        name: value
        for name, value in price_filter._asdict().items()
        if value is not None
    }
    # Each pushdown filter is implied by a condition, in a form Parquet can evaluate on the copy.
    conditions, pushdown_filters = [], []
    for name in filter_values.keys() & {"service_family", *CLUSTERING_NAME_COLUMNS}:
        conditions.append(matches_name(name, filter_values[name]))
    for name in filter_values.keys() & CLUSTERING_NAME_COLUMNS:
        pushdown_filters.append(
            col(f"{name}_hash") == _name_hash(lit(filter_values[name]))
        )
    for bound, compare in (
        (price_filter.starts_from, operator.ge),
        (price_filter.starts_before, operator.lt),
    ):
        if bound is not None:
            conditions.append(compare(col("effective_start_date"), time_literal(bound)))
            pushdown_filters.append(
                compare(col("start_micros"), epoch_micros(time_sql(bound)))
            )

    if price_filter.meter_id is not None:
        prices = filter_by_meter(store.prices.read(), price_filter.meter_id)
    elif (
        pushdown_filters
        and (state := CopyState(store.clustered_prices, store.prices)).current
    ):
        prices = reduce(DataFrame.where, pushdown_filters, state.current_rows())
        if state.behind:
            prices = prices.select(RETAIL_PRICES_SCHEMA.names).union(
                state.other_prices()
            )
    else:
        prices = store.prices.read()
    if price_filter.currency is not None:
        prices = filter_by_currency(prices, price_filter.currency)
    return reduce(DataFrame.where, conditions, prices).select(
        RETAIL_PRICES_SCHEMA.names
    )


def _apply_z_order(prices: DataFrame) -> DataFrame:
    """Add name hashes, then range-partition and sort the prices by Z-value.

    The price key breaks ties, so rows in a skewed cell are still split evenly across partitions.
    """
    hash_cols = {
        f"{name}_hash": _name_hash(col(name)) for name in CLUSTERING_NAME_COLUMNS
    }
    cell_cols = {
        f"{name}_cell": shiftright(name, 31 - _COORDINATE_BITS) for name in hash_cols
    }
    with_cells = (
        _with_date_buckets(prices).withColumns(hash_cols).withColumns(cell_cols)
    )
    with_z_value = with_cells.withColumn(
        "z", z_value([*cell_cols, "date_cell"], _COORDINATE_BITS)
    )
    return with_z_value.repartitionByRange("z", *PRICE_KEY).sortWithinPartitions(
        "z", *PRICE_KEY
    )


def _with_date_buckets(prices: DataFrame) -> DataFrame:
    """Add `date_cell`, the start date's quantile bucket, which is robust to outlier dates."""
    num_cells = 2**_COORDINATE_BITS
    start_micros = epoch_micros("effective_start_date")
    with_time = prices.withColumns(
        {"start_micros": start_micros, "time": start_micros.cast("double")}
    )
    probabilities = expr(f"array({', '.join(f'{n / 256}D' for n in range(256))})")
    [quantiles] = with_time.select(percentile_approx("time", probabilities)).first()
    splits = [-float("inf"), *sorted(set(quantiles or [0.0])), float("inf")]
    with_rank = Bucketizer(splits=splits, inputCol="time", outputCol="rank").transform(
        with_time
    )
    return with_rank.withColumn(
        "date_cell", floor(col("rank") * num_cells / (len(splits) - 1))
    )


def _name_hash(name_col: Column) -> Column:
    return shiftrightunsigned(F.hash(folded(name_col)), 1)
