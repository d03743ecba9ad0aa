"""Price history: changes, validity periods, point-in-time prices and a price index."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, exp, expr, lag, lead, lit

from ratebook.functions.money import change_ratio
from ratebook.functions.names import folded
from ratebook.operators.groups import get_first_per_group, get_top_n_per_group
from ratebook.operators.prices import build_ordered_series
from ratebook.operators.skew import (
    following,
    group_aggregate,
    previous_row,
    running_sum,
)
from ratebook.schemas import PRICE_KEY, SERIES_KEY


@dataclass(frozen=True)
class QuarterRange:
    """The calendar quarters covering `first` through `last` inclusive, indexed from 0."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError("the last quarter must not come before the first")

    def __len__(self) -> int:
        return self._since_year_zero(self.last) - self._since_year_zero(self.first) + 1

    def start_sql(self, index_sql: str) -> str:
        """Return SQL for the first day of the quarter at the given index."""
        quarter_sql = f"({index_sql} + {self._since_year_zero(self.first)})"
        return f"make_date(int({quarter_sql} DIV 4), {quarter_sql} % 4 * 3 + 1, 1)"

    def first_from_sql(self, timestamp_sql: str) -> str:
        """Return SQL for the index of the first quarter starting at or after `timestamp_sql`.

        Evaluates to `len(self)` if the range has no such quarter.
        """
        prev_instant_sql = f"{timestamp_sql} - INTERVAL 1 MICROSECOND"
        quarter_sql = f"year({prev_instant_sql}) * 4 + quarter({prev_instant_sql})"
        return f"least(greatest({quarter_sql} - {self._since_year_zero(self.first)}, 0), {len(self)})"

    @staticmethod
    def _since_year_zero(day: date) -> int:
        return day.year * 4 + (day.month - 1) // 3


def price_changes(prices: DataFrame) -> DataFrame:
    """Return every version whose price differs from the previous version's."""
    return _find_price_changes(prices).select(
        *PRICE_KEY,
        "previous_start_date",
        "old_price",
        "new_price",
        change_ratio("old_price", "new_price").alias("change_ratio"),
    )


def top_price_movers(prices: DataFrame, limit: int = 5) -> DataFrame:
    """Return the largest relative increases and cuts between paid prices, per currency and service."""
    changes = (
        _find_price_changes(prices)
        .filter("service_name IS NOT NULL AND old_price > 0 AND new_price > 0")
        .select(
            *PRICE_KEY,
            folded("service_name").alias("service"),
            expr("if(new_price > old_price, 'rise', 'cut') AS direction"),
            expr(
                "CAST(try_divide(new_price, old_price) AS DECIMAL(38, 6)) AS price_ratio"
            ),
        )
    )
    group_keys = ["currency_code", "service", "direction"]
    version_keys = ["meter_id", "effective_start_date"]
    order_by = [
        expr("if(direction = 'rise', -price_ratio, price_ratio)"),
        *version_keys,
    ]
    ranked = get_top_n_per_group(changes, group_keys, order_by, limit, "move_rank")
    return ranked.select(*group_keys, "move_rank", *version_keys, "price_ratio")


def price_periods(prices: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same price into periods, each valid until the next."""
    series = build_ordered_series(prices)
    one = lit(1)
    versions = series.with_columns(
        prices.select(*PRICE_KEY, "retail_price"),
        before=previous_row("retail_price"),
        version_no=running_sum(one),
        series_length=group_aggregate(F.sum, one),
    )
    period_starts = versions.filter(
        "before IS DISTINCT FROM struct(retail_price)"
    ).drop("before")
    period_starts = series.computed_once(period_starts)
    periods = series.with_columns(
        period_starts, next=following("effective_start_date", "version_no")
    )
    return periods.selectExpr(
        *SERIES_KEY,
        "effective_start_date AS valid_from",
        "next.effective_start_date AS valid_to",
        "retail_price",
        "coalesce(next.version_no, series_length + 1) - version_no AS versions",
    )


def get_prices_as_of(prices: DataFrame, quarters: QuarterRange) -> DataFrame:
    """Return the version of each series in effect at the start of each quarter."""
    intervals = _build_quarterly_intervals(prices, quarters).filter(
        "from_quarter < until_quarter"
    )
    return intervals.selectExpr(
        "*", "explode(sequence(from_quarter, until_quarter - 1)) AS quarter"
    ).selectExpr(
        f"{quarters.start_sql('quarter')} AS as_of_date",
        *SERIES_KEY,
        "effective_start_date",
        "retail_price",
    )


def compute_service_price_index(prices: DataFrame, quarters: QuarterRange) -> DataFrame:
    """Compute a chained price index per currency and service, with the first quarter as 100.

    Each link is the geometric mean of the price ratios of series that were paid at both quarter
    starts, so added or removed meters do not affect it. A series is attributed to its latest service.
    """
    series_window = Window.partitionBy(SERIES_KEY).orderBy("from_quarter")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    log_price = expr("if(retail_price > 0, ln(retail_price), NULL)")
    intervals = _build_quarterly_intervals(prices, quarters).withColumns(
        {
            "service": folded(F.last("service_name").over(unbounded_window)),
            "log_ratio": log_price - lag(log_price).over(series_window),
        }
    )
    # Pre-aggregate intervals covering the same quarters, so only totals are exploded per quarter.
    group_keys = ["currency_code", "service"]
    quarterly_links = (
        intervals.filter("service IS NOT NULL")
        .groupBy(*group_keys, "from_quarter", "until_quarter")
        .agg(
            expr("count(log_ratio) AS matched_on_arrival"),
            expr("count_if(retail_price > 0) AS matched_later"),
            expr("sum(log_ratio) AS log_ratios"),
        )
        .selectExpr("*", f"explode(sequence(0, {len(quarters) - 1})) AS quarter")
        .filter("quarter > 0")
        .groupBy(*group_keys, "quarter")
        .agg(
            expr(
                "sum(CASE WHEN quarter = from_quarter THEN matched_on_arrival "
                "WHEN quarter > from_quarter AND quarter < until_quarter THEN matched_later "
                "ELSE 0 END) AS matched_meters"
            ),
            expr("sum(log_ratios) FILTER (WHERE quarter = from_quarter) AS log_ratios"),
        )
    )
    mean_log_ratio = expr("coalesce(try_divide(log_ratios, matched_meters), 0)")
    cumulative_log_ratio = F.sum(mean_log_ratio).over(
        Window.partitionBy(group_keys).orderBy("quarter")
    )
    return quarterly_links.select(
        *group_keys,
        expr(f"{quarters.start_sql('quarter')} AS quarter_start"),
        "matched_meters",
        exp(mean_log_ratio).alias("quarter_ratio"),
        (100 * exp(cumulative_log_ratio)).alias("price_index"),
    )


def _find_price_changes(prices: DataFrame) -> DataFrame:
    versions = build_ordered_series(prices).with_columns(
        prices, before=previous_row("effective_start_date", "retail_price")
    )
    price_changed = (
        "before IS NOT NULL AND before.retail_price IS DISTINCT FROM retail_price"
    )
    return versions.filter(price_changed).selectExpr(
        "*",
        "before.effective_start_date AS previous_start_date",
        "before.retail_price AS old_price",
        "retail_price AS new_price",
    )


def _build_quarterly_intervals(prices: DataFrame, quarters: QuarterRange) -> DataFrame:
    """Return versions with the quarter starts they cover, as `[from_quarter, until_quarter)`.

    Only the latest version as of each quarter start is kept, plus the latest after the final one.
    The window therefore sees at most one row per series and quarter, however often prices change.
    """
    from_quarter = expr(quarters.first_from_sql("effective_start_date"))
    latest_versions = get_first_per_group(
        prices.withColumn("from_quarter", from_quarter),
        [*SERIES_KEY, "from_quarter"],
        [desc("effective_start_date")],
    )
    series_window = Window.partitionBy(SERIES_KEY).orderBy("from_quarter")
    return latest_versions.withColumn(
        "until_quarter", lead("from_quarter", 1, len(quarters)).over(series_window)
    )
