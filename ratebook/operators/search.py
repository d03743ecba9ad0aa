"""Search current prices by product, SKU, service or meter name, ranking hits by descending price.

A single search scans the price table. Batch or repeated searches use a `SearchIndex`.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    dense_rank,
    desc_nulls_last,
    explode,
    expr,
    lit,
    lower,
)

from ratebook.functions.wildcards import contains_sql
from ratebook.operators.prices import current_rows, filter_by_currency
from ratebook.operators.skew import OrderedGroups, running_sum
from ratebook.operators.trigrams import TrigramIndex
from ratebook.schemas import BASE_CURRENCY
from ratebook.sources.scratch import materialize

DEFAULT_MAX_ROWS = 50

_SEARCH_COLUMNS = ["product_name", "sku_name", "service_name", "meter_name"]
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def search_prices(
    prices: DataFrame,
    text: str | None,
    currency: str = BASE_CURRENCY,
    limit: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Return the highest current prices with `text` in a name. Empty or None text finds no rows."""
    predicates = [
        contains_sql(f"lower({name})", text.lower()) for name in _SEARCH_COLUMNS if text
    ]
    return (
        current_rows(filter_by_currency(prices, currency))
        .filter(" OR ".join(predicates) or "false")
        .orderBy(_price_desc_sort_keys())
        .limit(limit)
        .selectExpr(
            "meter_id",
            *_SEARCH_COLUMNS,
            "arm_region_name AS region",
            "coalesce(double(retail_price), 0) AS price",
            "unit_of_measure AS unit",
            "effective_start_date",
        )
    )


class SearchIndex(NamedTuple):
    """A trigram index of the current prices' lowercased names, with a posting list per name.

    `holders` stores the postings, which map names to meters. `place` ranks them by descending price
    within each name and currency. The top `n` hits of a search are among the top `n` postings of
    its matching names, so a name shared by a third of all meters costs no more than any other.
    """

    names: TrigramIndex
    holders: DataFrame

    @classmethod
    def of(
        cls, prices: DataFrame, known_names: DataFrame | None = None
    ) -> "SearchIndex":
        """Index the current state of a price table, omitting trigrams for any `known_names`."""
        names = array_compact(array_distinct(array(*map(lower, _SEARCH_COLUMNS))))
        columns = [
            "currency_code",
            "meter_id",
            "retail_price",
            explode(names).alias("name"),
        ]
        postings = materialize(current_rows(prices).select(columns))
        new_names = postings.select("name").distinct()
        if known_names is not None:
            new_names = new_names.join(known_names, "name", "left_anti")
        return cls(
            TrigramIndex.of(new_names),
            _rank_by_price(postings, ["name", "currency_code"], "place"),
        )

    def search(self, searches: DataFrame) -> DataFrame:
        """Return ranked hits for every row of `searches` by joining against the index."""
        requests = searches.selectExpr(
            "search_id",
            "lower(search_text) AS pattern",
            f"coalesce(upper(rtrim(currency_code)), '{BASE_CURRENCY}') AS currency_code",
            f"coalesce(max_rows, {DEFAULT_MAX_ROWS}) AS max_rows",
        ).filter("pattern != '' AND max_rows > 0")
        has_large_limit = col("max_rows") > _WINDOW_GROUP_LIMIT_THRESHOLD
        max_limits = dict(requests.groupBy(has_large_limit).max("max_rows").collect())
        matches = requests.join(self.names.matches(requests), "pattern")
        # A meter can match on several names. Such duplicates do not affect dense_rank, so Spark
        # can limit each search before the shuffle and deduplicate afterwards.
        rank = dense_rank().over(
            Window.partitionBy("search_id").orderBy(_price_desc_sort_keys())
        )
        hits = self._hits(
            matches.filter(~has_large_limit), max_limit := max_limits.get(False, 0)
        )
        ranked = (
            hits.withColumn("hit_rank", rank)
            .filter(col("hit_rank") <= max_limit)
            .distinct()
        )
        # Rank large-limit searches separately so the rest keep the window group limit optimization.
        if True in max_limits:
            hits = materialize(
                self._hits(matches.filter(has_large_limit), max_limits[True]).distinct()
            )
            ranked = ranked.union(_rank_by_price(hits, ["search_id"], "hit_rank"))
        return ranked.filter("hit_rank <= max_rows").selectExpr(
            "search_id", "int(hit_rank) AS hit_rank", "meter_id", "retail_price"
        )

    def _hits(self, matches: DataFrame, max_limit: int) -> DataFrame:
        """Return the top postings for each matched name. No `max_rows` may exceed `max_limit`."""
        return (
            matches.join(
                self.holders.filter(col("place") <= max_limit),
                ["name", "currency_code"],
            )
            .filter("place <= max_rows")
            .select("search_id", "max_rows", "meter_id", "retail_price")
        )


def batch_search(prices: DataFrame, searches: DataFrame) -> DataFrame:
    """Build an index over `prices` and return ranked hits for every row of `searches`."""
    return SearchIndex.of(prices).search(searches)


def _rank_by_price(df: DataFrame, keys: list[str], rank_column: str) -> DataFrame:
    """Number each group's rows by descending price, handling groups too large for one task."""
    negated_price = expr("coalesce(-double(retail_price), 1e30)")
    groups = OrderedGroups(df, keys, _price_desc_sort_keys(), negated_price)
    return groups.with_columns(df, **{rank_column: running_sum(lit(1))})


def _price_desc_sort_keys() -> list[Column | str]:
    return [desc_nulls_last("retail_price"), "meter_id"]
