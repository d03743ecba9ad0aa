"""Incremental refresh of the store's mergeable price summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from ratebook.operators.summaries import (
    compute_meter_stats,
    assign_new_meter_numbers,
    summary_parts,
)
from ratebook.schemas import STRING, build_schema
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.scratch import Scratch
from ratebook.sources.store import PriceStore
from ratebook.sources.tables import parse_partition_values

_SOURCE_SCHEMA = build_schema(prices_write=STRING, currency_code=STRING)


def refresh_summaries(store: PriceStore) -> DataFrame:
    """Recompute summaries for currencies whose prices changed and return all partial aggregates.

    Each partial aggregate records the price table write it came from, so unchanged currencies are
    not read. Meter numbers are immutable and written before the aggregates that reference them, so
    an interrupted refresh can be recovered by calling this again.
    """
    store.write_seeds("retail_prices")
    parts = store.summary_parts
    meter_numbers = store.meter_numbers
    version = store.prices.version()
    # Both sets hold one pair per currency, because a price write overwrites each currency in it.
    current_sources = {
        tuple(parse_partition_values(folder).values()) for folder in version.folders
    }
    summarized_sources = set(
        map(tuple, parts.read().select(_SOURCE_SCHEMA.names).distinct().collect())
    )
    if changed_currencies := {
        currency for _, currency in current_sources ^ summarized_sources
    }:
        is_changed = col("currency_code").isin(*changed_currencies)
        with Scratch(store.spark) as scratch:
            meter_stats = scratch.keep(
                compute_meter_stats(store.prices.read(version).filter(is_changed))
            )
            meter_numbers.add(
                assign_new_meter_numbers(meter_stats, meter_numbers.read(), scratch)
            )
            sources_df = broadcast(
                create_local_dataframe(store.spark, current_sources, _SOURCE_SCHEMA)
            )
            new_parts = summary_parts(meter_stats, meter_numbers.read()).join(
                sources_df, "currency_code"
            )
            parts.update(
                lambda old_parts: old_parts.filter(~is_changed).unionByName(new_parts)
            )
    return parts.read()
