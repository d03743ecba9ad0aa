"""Score which new meter most likely replaced a retired one, so its price trend can be continued.

Names are compared by trigram similarity, which tolerates abbreviations, reordering and typos.
While `successors` reports the rule that matched, this gives a single confidence score for ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    lit,
    max_by,
    min_by,
    shiftleft,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from ratebook.functions.names import folded, trigrams
from ratebook.functions.times import epoch_micros
from ratebook.operators.ledger import get_load_times
from ratebook.operators.similarity import find_best_matches
from ratebook.operators.snapshots import count_loads_after
from ratebook.schemas import SERIES_KEY
from ratebook.sources.scratch import materialize

MIN_SCORE = 0.4
MAX_DELAY_DAYS = 366

_BLOCKING_COLUMNS = ["service_name", "arm_region_name"]
_COMPARISON_COLUMNS = ["product_name", "sku_name", "meter_name"]
# Score thresholds to try first. They are only an optimization and do not affect the result.
_EARLY_PASS_THRESHOLDS = (0.9, 0.65)
_MICROS_PER_DAY = 86_400_000_000


def find_likely_successors(
    prices: DataFrame,
    runs: DataFrame,
    min_score: float = MIN_SCORE,
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Return each retired series with its best `successor_meter_id` and `score`, or nulls.

    Its current row is compared with the first version of every other series in the same currency,
    service and region that starts later, and within `max_delay_days` before or after it was last
    seen. Both prices must be positive. The score is the trigram Jaccard similarity of the product,
    SKU and meter names, times the ratio of the lower price to the higher. Ties are broken by the
    lowest meter ID, and several meters may share a successor.
    """
    lifespans = materialize(_get_series_lifespans(prices, runs))
    retired = lifespans.filter("is_retired")
    is_in_time_window = expr("offer.start > seeker.start") & (
        F.abs(expr("offer.start - seeker.last_seen"))
        <= max_delay_days * _MICROS_PER_DAY
    )
    price_ratio = expr(
        "least(seeker.price, offer.price) / greatest(seeker.price, offer.price)"
    )
    matches = find_best_matches(
        _to_trigram_sets(retired, "last"),
        _to_trigram_sets(lifespans, "first"),
        levels=[
            *(score for score in _EARLY_PASS_THRESHOLDS if score > min_score),
            min_score,
        ],
        weight=when(is_in_time_window, price_ratio),
        tie_break=col("offer.meter_id"),
    ).selectExpr(
        "seeker.meter_id",
        "seeker.currency_code",
        "offer.meter_id AS successor_meter_id",
        "score",
    )
    # The matches grow with the catalog, so use a sort-merge join rather than a broadcast.
    matches = matches.hint("merge")
    return retired.select(*SERIES_KEY, "last_seen_utc").join(
        matches, SERIES_KEY, "left"
    )


def _get_series_lifespans(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the `first` and `last` version of each series whose currency has ever been loaded."""
    start_col = "effective_start_date"
    version = struct(
        start_col, "retail_price", *_BLOCKING_COLUMNS, *_COMPARISON_COLUMNS
    )
    return (
        prices.groupBy(SERIES_KEY)
        .agg(
            min_by(version, start_col).alias("first"),
            max_by(version, start_col).alias("last"),
            F.max("last_seen_utc").alias("last_seen_utc"),
        )
        .join(get_load_times(runs), "currency_code")
        .withColumn("is_retired", count_loads_after("last_seen_utc") > 0)
        .drop("loads")
    )


def _to_trigram_sets(lifespans: DataFrame, version_col: str) -> DataFrame:
    """Convert each series' first or last version to a trigram set, keeping only paid versions."""
    blocking_key = array("currency_code", *map(folded, _BLOCKING_COLUMNS))
    name_trigrams = concat(
        *(trigrams(coalesce(folded(name), lit(""))) for name in _COMPARISON_COLUMNS)
    )
    record = struct(
        *SERIES_KEY,
        col("retail_price").cast("double").alias("price"),
        epoch_micros("effective_start_date").alias("start"),
        epoch_micros("last_seen_utc").alias("last_seen"),
    )
    return (
        lifespans.select("*", f"{version_col}.*")
        .filter("retail_price > 0")
        .select(
            to_json(blocking_key),
            array_distinct(transform(name_trigrams, _pack_trigram)),
            record,
        )
        .toDF("scope", "tokens", "record")
    )


def _pack_trigram(trigram: Column) -> Column:
    """Pack a trigram into a long for faster comparison, using 21 bits per code point."""
    code_points = (F.ascii(substring(trigram, i + 1, 1)).cast("long") for i in range(3))
    return sum(
        shiftleft(code_point, 21 * i) for i, code_point in enumerate(code_points)
    )
