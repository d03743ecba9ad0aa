"""Predict a meter's service family from the words in its names.

The model is multinomial naive Bayes, stored as a table with one row per word and joined to the
meters. It covers the catalog's full vocabulary and never has to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    isnull,
    log,
    log1p,
    struct,
)

from ratebook.functions.names import folded
from ratebook.operators.groups import get_first_per_group
from ratebook.operators.prices import current_rows, filter_by_currency
from ratebook.operators.skew import SkewedKeys
from ratebook.schemas import BASE_CURRENCY
from ratebook.sources.scratch import materialize

_NAME_COLUMNS = ["product_name", "sku_name", "meter_name", "unit_of_measure"]
_SMOOTHING = 0.5

# Added to every meter, so its counts are the family sizes and each meter is scored on all families.
_COMMON_WORD = "*"


def predict_families(
    prices: DataFrame, held_out: Column | None = None, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Train naive Bayes on labeled meters and return a `predicted_family` for unlabeled ones.

    Meters matching `held_out` are excluded from training and also scored, to measure accuracy.
    """
    needs_prediction = isnull("service_family")
    if held_out is not None:
        needs_prediction |= held_out.eqNullSafe(True)
    meters = materialize(
        current_rows(filter_by_currency(prices, currency)).select(
            "meter_id",
            folded("service_family").alias("actual_family"),
            _words().alias("words"),
            needs_prediction.alias("is_wanted"),
        )
    )
    to_predict = meters.filter("is_wanted")
    word_counts = materialize(
        meters.filter("NOT is_wanted")
        .selectExpr("actual_family AS family", "explode(words) AS word")
        .groupBy("word", "family")
        .count()
    )
    predictions = get_first_per_group(
        _compute_log_odds(to_predict, word_counts),
        ["meter_id"],
        [desc("log_odds"), "family"],
    )
    return to_predict.join(predictions, "meter_id", "left").selectExpr(
        "meter_id", "actual_family", "family AS predicted_family"
    )


def _compute_log_odds(meters: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Compute `log_odds` for each meter and family.

    Each in-vocabulary word is first scored as if unseen in the family, then adjusted by the `gain`
    from its actual count. This keeps the model sparse: zero-count word-family pairs need no row.
    """
    vocab_size = word_counts.select("word").distinct().count()
    family_stats = word_counts.groupBy("family").agg(
        expr(f"ln(sum(count) FILTER (WHERE word = '{_COMMON_WORD}')) AS prior"),
        log(_SMOOTHING / (F.sum("count") + _SMOOTHING * vocab_size)).alias(
            "unused_word"
        ),
    )
    gain = log1p(col("count") / _SMOOTHING).alias("gain")
    model = word_counts.groupBy("word").agg(
        collect_list(struct("family", gain)).alias("gains")
    )
    words = meters.selectExpr("meter_id", "explode(words) AS word")
    gains = (
        SkewedKeys(words, ["word"])
        .join(words, model)
        .groupBy("meter_id")
        # Sort the gains so that identical names produce identical floating-point sums.
        .agg(
            expr("count(*) AS known"),
            expr("sort_array(flatten(collect_list(gains))) AS all"),
        )
        .selectExpr("meter_id", "known", "inline(all)")
        .groupBy("meter_id", "known", "family")
        .agg(F.sum("gain").alias("gain"))
    )
    return (
        SkewedKeys(word_counts, ["family"])
        .join(gains, family_stats)
        .withColumn("log_odds", expr("prior + known * unused_word + gain"))
    )


def _words() -> Column:
    """Tokenize the name columns into distinct words, each prefixed with its source column."""
    token_exprs = (
        rf"transform(split(lower(coalesce({name}, '')), r'\s+'), word -> concat('{name}:', word))"
        for name in _NAME_COLUMNS
    )
    return expr(
        f"array_distinct(concat(array('{_COMMON_WORD}'), {', '.join(token_exprs)}))"
    )
