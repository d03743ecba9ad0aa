"""Predict the probability that a meter gets a new price version within a year.

The model is trained on features as of one year before the cutoff, with labels from the year that
followed. It then scores meters on their features as of the cutoff, so no data from the cutoff
onward can leak into a risk score.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, make_ym_interval

from ratebook.functions.names import folded
from ratebook.functions.times import time_literal
from ratebook.operators.prices import filter_by_currency
from ratebook.operators.skew import SkewedKeys
from ratebook.schemas import BASE_CURRENCY
from ratebook.sources.scratch import materialize

_FEATURES = {
    "change_rate": "ln((past_versions - 0.5) / (age_days / 365 + 1))",
    "recent_versions": "ln(1 + versions_last_year)",
    "quiet_time": "ln(1 + quiet_days / 365)",
    "age": "ln(1 + age_days / 365)",
}
# Pseudo-count of average meters used to shrink each service's rate toward the overall rate.
_PRIOR_METERS = 20


def predict_repricing_risk(
    prices: DataFrame, cutoff: datetime, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return each meter known at `cutoff` with its predicted `risk` and `repriced` outcome."""
    histories = materialize(
        _build_meter_histories(filter_by_currency(prices, currency), cutoff)
    )
    scored = _with_risk(
        histories.filter("years_back = 0"), histories.filter("years_back = 1")
    )
    return scored.select("meter_id", "past_versions", "repriced", "risk")


def _with_risk(meters: DataFrame, training: DataFrame) -> DataFrame:
    """Add `risk` using logistic regression on meter history and the service's repricing rate."""
    if training.isEmpty():
        return meters.withColumn("risk", lit(0.5))
    feature_cols = [*_FEATURES, "service_rate"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    examples = assembler.transform(with_service_rates(training, training))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
    log_odds = sum(
        (
            float(weight) * col(name)
            for name, weight in zip(feature_cols, model.coefficients)
        ),
        lit(model.intercept),
    )
    return with_service_rates(meters, training).withColumn(
        "risk", 1 / (1 + exp(-log_odds))
    )


def with_service_rates(meters: DataFrame, training: DataFrame) -> DataFrame:
    """Target-encode `service` as `service_rate`, its smoothed mean `label` in `training`."""
    [overall_rate] = training.select(avg("label")).first()
    smoothed_rate = (F.sum("label") + _PRIOR_METERS * overall_rate) / (
        count("*") + _PRIOR_METERS
    )
    service_rates = training.groupBy("service").agg(smoothed_rate.alias("service_rate"))
    joined = SkewedKeys(meters, ["service"]).join(meters, service_rates, "left")
    return joined.fillna(overall_rate, ["service_rate"])


def _build_meter_histories(versions: DataFrame, cutoff: datetime) -> DataFrame:
    """Build each meter's features and next-year label as of the cutoff and one year earlier."""
    start_col = "effective_start_date"
    as_of_filter = f"FILTER (WHERE {start_col} < seen_at)"
    return (
        versions.select("meter_id", start_col, folded("service_name").alias("service"))
        .withColumn("years_back", F.expr("explode(array(0, 1))"))
        .withColumn("seen_at", time_literal(cutoff) - make_ym_interval("years_back"))
        .groupBy("meter_id", "years_back")
        .agg(
            F.expr(f"count(*) {as_of_filter} AS past_versions"),
            F.expr(
                f"count_if({start_col} >= seen_at - INTERVAL 1 YEAR) {as_of_filter} AS versions_last_year"
            ),
            F.expr(f"max(datediff(seen_at, {start_col})) {as_of_filter} AS age_days"),
            F.expr(f"min(datediff(seen_at, {start_col})) {as_of_filter} AS quiet_days"),
            F.expr(f"max_by(service, {start_col}) {as_of_filter} AS service"),
            F.expr(
                f"any({start_col} >= seen_at AND {start_col} < seen_at + INTERVAL 1 YEAR) AS repriced"
            ),
        )
        .filter("past_versions > 0")
        .selectExpr(
            "meter_id",
            "years_back",
            "past_versions",
            "repriced",
            "double(repriced) AS label",
            "coalesce(concat('named ', service), 'unnamed') AS service",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )
