"""Match each retired meter to the new meter that replaced it.

A successor has the retired meter's currency, region, service and unit, first appears within about
one load of the retirement, is still listed afterward, and starts at half to twice the last price.
Names must also match as closely as possible: the rules below are tried in order. The first rule
with any candidates applies, and they are ranked by name similarity, then by price distance.

Meters that match under a rule share a blocking key. Sorting a block by price puts each retired
meter between its two nearest candidates, which gives the exact best match without a pairwise join.
Reworded names are found by a similarity search over meters that no stricter rule has matched.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from ratebook.functions.names import folded
from ratebook.operators.ledger import get_load_times
from ratebook.operators.similarity import find_best_matches
from ratebook.operators.skew import OrderedGroups, last_non_null, next_non_null
from ratebook.operators.snapshots import count_loads_after
from ratebook.schemas import SERIES_KEY
from ratebook.sources.scratch import materialize

MAX_PRICE_FACTOR = 2.0

# Names count as reworded if their word stems reach this Jaccard similarity and the numbers in the
# SKU name are unchanged. Stems tolerate abbreviations and typos; the numbers rule out other sizes.
MIN_STEM_OVERLAP = 0.5
_STEM_LENGTH = 4

_BLOCKING_COLUMNS = ["arm_region_name", "service_name", "unit_of_measure"]
_COMPARISON_COLUMNS = ["product_name", "sku_name", "meter_name"]

# When this matches twice in a row, as in "SG4 g2", the first match is a size, not a generation.
_GENERATION_PATTERN = r"(?:gen|[gv])\d+\b"

# Maps each rule to the name columns that must match and a regex for the text to ignore in them.
_NAME_RULES = {
    "same_names": (_COMPARISON_COLUMNS, r"\s"),
    "next_generation": (
        _COMPARISON_COLUMNS,
        rf"\s|{_GENERATION_PATTERN}(?!\s*{_GENERATION_PATTERN})",
    ),
    "reworded": (_COMPARISON_COLUMNS, r"^\s+"),
    "moved_product": (["sku_name", "meter_name"], r"\s"),
    "resized": (_COMPARISON_COLUMNS, r"[\s\d]"),
    "same_product": (["product_name"], r"\s"),
}

_REWORDED_RULE_INDEX = list(_NAME_RULES).index("reworded")
_BLOCKING_KEY = ["names", "rule", "handover"]

# Prices are mapped to an integer log scale, with free and unpriced meters far below the rest.
_STEPS_PER_LOG = 1_000_000
_UNPAID_PRICE_POSITION = -100 * _STEPS_PER_LOG
_MAX_PRICE_GAP = round(math.log(MAX_PRICE_FACTOR) * _STEPS_PER_LOG) + 1


def match_meter_successors(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each retired series with its successor and `matched_by` rule, or nulls if unmatched."""
    # A series appears in many blocks, so use a compact surrogate key. Keys follow meter ID order.
    lifespans = _get_series_lifespans(prices, runs).orderBy(SERIES_KEY)
    lifespans = materialize(
        lifespans.withColumn("series", monotonically_increasing_id())
    )
    retired = lifespans.filter("loads_missed > 0")
    new_series = lifespans.filter("is_new")
    retired_with_id = retired.filter("meter_id IS NOT NULL").withColumnRenamed(
        "loads_missed", "handover"
    )
    queries = _with_blocking_keys(
        retired_with_id.select("series", "currency_code", "last.*", "handover")
    )
    candidates = _build_candidates(new_series)
    is_reworded = col("rule") == _REWORDED_RULE_INDEX
    nearest = _find_nearest_candidates(
        queries.filter(~is_reworded), candidates.filter(~is_reworded)
    )
    nearest = materialize(nearest)
    matched = nearest.filter(col("rule") < _REWORDED_RULE_INDEX).hint("shuffle_hash")
    unmatched = queries.filter(is_reworded).join(matched, "series", "left_anti")
    successors = new_series.selectExpr(
        "series AS candidate",
        "meter_id AS successor_meter_id",
        "first.effective_start_date AS successor_start_date",
        "first.retail_price AS successor_price",
    )
    best_matches = (
        nearest.unionByName(
            _find_reworded_candidates(unmatched, candidates.filter(is_reworded))
        )
        .groupBy("series")
        .agg(F.expr("min(struct(rule, gap, candidate)) AS best"))
        .select("series", "best.rule", "best.candidate")
        .join(successors.hint("merge"), "candidate")
    )
    return retired.join(best_matches.hint("merge"), "series", "left").select(
        *SERIES_KEY,
        "last_seen_utc",
        col("last.retail_price").alias("last_price"),
        "successor_meter_id",
        "successor_start_date",
        "successor_price",
        get(lit(list(_NAME_RULES)), "rule").alias("matched_by"),
    )


def _get_series_lifespans(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Return new and retired series with their first and last version and the load count since each.

    Series that predate the first load and are still listed cannot be matched, so they are excluded.
    """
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
        .withColumn("loads_since_start", count_loads_after(f"first.{start_col}"))
        .withColumn("loads_missed", count_loads_after("last_seen_utc"))
        .withColumn("is_new", F.expr("loads_since_start < size(loads)"))
        .filter("is_new OR loads_missed > 0")
        .drop("loads")
    )


def _build_candidates(new_series: DataFrame) -> DataFrame:
    """Explode each new series into one `candidate` row per rule and eligible `handover`.

    `handover` identifies the last load that contained the retired series.
    """
    handovers = F.expr(
        "explode(sequence(loads_since_start - 1, loads_since_start + 1))"
    )
    return (
        _with_blocking_keys(new_series.select("*", "first.*"))
        .withColumns({"handover": handovers, "candidate": col("series")})
        .filter("handover > loads_missed")
    )


def _find_nearest_candidates(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the `candidate` nearest in price, below or above, for each retired series and rule."""
    deduplicated = candidates.groupBy(*_BLOCKING_KEY, "place").agg(
        F.min("candidate").alias("candidate")
    )
    entries = queries.select(*_BLOCKING_KEY, "place", "series")
    entries = materialize(entries.unionByName(deduplicated, allowMissingColumns=True))
    entries = entries.selectExpr(
        "*", "if(series IS NULL, struct(place, candidate), NULL) AS offer"
    )
    # Candidates have a null `series` here, so they sort before retired meters with the same price.
    blocks = OrderedGroups(
        entries, _BLOCKING_KEY, ["place", "series"], col("place"), "series"
    )
    below_sql, above_sql = (
        f"""if(abs(place - {side}.place) <= {_MAX_PRICE_GAP},
               struct(abs(place - {side}.place) AS gap, {side}.candidate AS candidate), NULL)"""
        for side in ("below", "above")
    )
    return (
        blocks.with_columns(
            entries, below=last_non_null("offer"), above=next_non_null("offer")
        )
        .filter("series IS NOT NULL")
        .selectExpr("series", "rule", f"least({below_sql}, {above_sql}) AS nearest")
        .filter("nearest IS NOT NULL")
        .select("series", "rule", "nearest.*")
    )


def _find_reworded_candidates(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each retired series' best `candidate` by stem similarity, then by price distance."""
    words_sql = rf"regexp_extract_all(concat_ws(' ', {', '.join(_COMPARISON_COLUMNS)}), r'[\pL\pN]+', 0)"
    numbers_sql = r"sort_array(regexp_extract_all(sku_name, r'\d+', 0))"
    blocking_cols_sql = ", ".join(f"coalesce({name}, '')" for name in _BLOCKING_COLUMNS)
    blocking_key = F.expr(
        f"xxhash64(handover, currency_code, {blocking_cols_sql}, {numbers_sql})"
    )
    stems = F.expr(
        f"array_distinct(transform({words_sql}, word -> left(word, {_STEM_LENGTH})))"
    )
    token_sets = (
        df.select(blocking_key, stems, struct(id_col, "place")).toDF(
            "scope", "tokens", "record"
        )
        for df, id_col in ((queries, "series"), (candidates, "candidate"))
    )
    gap = F.expr("abs(seeker.place - offer.place)")
    return find_best_matches(
        *token_sets, [MIN_STEM_OVERLAP], when(gap <= _MAX_PRICE_GAP, 1), gap
    ).select(
        "seeker.series",
        lit(_REWORDED_RULE_INDEX).alias("rule"),
        gap.alias("gap"),
        "offer.candidate",
    )


def _with_blocking_keys(versions: DataFrame) -> DataFrame:
    """Return one row per version and `rule`, with a `names` hash and scaled log price (`place`)."""

    def build_hash_sql(columns: list[str], ignore_pattern: str) -> str:
        stripped_names = (
            f"regexp_replace({name}, r'{ignore_pattern}', '')" for name in columns
        )
        hash_inputs = (
            f"coalesce({expr}, '')" for expr in [*_BLOCKING_COLUMNS, *stripped_names]
        )
        all_names_null = " AND ".join(f"{name} IS NULL" for name in columns)
        return f"if({all_names_null}, NULL, xxhash64(currency_code, {', '.join(hash_inputs)}))"

    hashes_sql = ", ".join(build_hash_sql(*rule) for rule in _NAME_RULES.values())
    return (
        versions.withColumns(
            {name: folded(name) for name in [*_BLOCKING_COLUMNS, *_COMPARISON_COLUMNS]}
        )
        .selectExpr(
            "*",
            f"coalesce(bigint(ln(retail_price) * {_STEPS_PER_LOG}), {_UNPAID_PRICE_POSITION}) AS place",
            f"posexplode(array({hashes_sql})) AS (rule, names)",
        )
        .filter("names IS NOT NULL")
    )
