"""Tests for the models against holdout data, reference solutions and synthetic ground truth."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from ratebook.models.family_classifier import predict_families
from ratebook.models.price_model import predict_holdout_prices
from ratebook.models.price_paths import cluster_price_paths
from ratebook.models.region_factors import fit_region_price_factors
from ratebook.models.repricing import predict_repricing_risk, with_service_rates
from ratebook.models.successors import match_meter_successors
from ratebook.operators.similarity import find_best_matches
from ratebook.queries import estimates
from ratebook.sources.inputs import read_prices
from tests.support import (
    at,
    measure_shuffle_bytes,
    connect_duckdb,
    capture_spark_events,
    collect_as_dict,
    price,
    run,
    values,
    measure_work,
)

CUTOFF = at("2025-01-01")
LOAD_DATES = [
    f"{year}-{month:02}-01" for year in (2024, 2025) for month in (1, 4, 7, 10)
]


def test_price_model_beats_service_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    meters = connect_duckdb(data_dir).sql("""
        SELECT meter_id, coalesce(lower(rtrim(service_name)), '?') AS service, ln(retail_price) AS y
        FROM (FROM retail_prices WHERE currency_code = 'USD'
              QUALIFY effective_start_date = max(effective_start_date) OVER (PARTITION BY meter_id))
        WHERE retail_price > 0 AND lower(rtrim(price_type)) = 'consumption'
    """).df()
    is_holdout = meters.meter_id.str[-1].isin(list("012"))
    training = meters[~is_holdout]
    holdout = meters[is_holdout]
    baseline = holdout.service.map(training.groupby("service").y.mean()).fillna(
        training.y.mean()
    )
    predictions = collect_as_dict(
        estimates.price_model(spark, data_dir), "meter_id", "predicted_price"
    )
    assert set(predictions) == set(holdout.meter_id)
    log_mae = np.abs(np.log(holdout.meter_id.map(predictions)) - holdout.y).mean()
    assert log_mae < 0.5 * np.abs(baseline - holdout.y).mean()


def test_holdout_prices_do_not_leak_into_predictions(prices, split_heavy_keys):
    training = [
        price(f"k{i}", amount=4, sku_name="a", arm_region_name="cheap")
        for i in range(20)
    ]
    training += [price("k", amount=8, sku_name="A ", arm_region_name="dear")]
    for holdout_price in (1, 1000):
        holdout = [
            price("x1", amount=holdout_price, sku_name="a", arm_region_name="DEAR"),
            price(
                "x2", amount=holdout_price, service_name="new", arm_region_name="new"
            ),
        ]
        df = prices(*training, *holdout).fillna("Consumption", ["price_type"])
        predictions = predict_holdout_prices(df, col("meter_id").startswith("x"))
        assert collect_as_dict(
            predictions, "meter_id", "predicted_price"
        ) == pytest.approx({"x1": 8, "x2": 4})
    assert set(values(predict_holdout_prices(df, lit(True)), "predicted_price")) == {
        (1.0,)
    }


def test_risk_ranks_repriced_meters_higher_without_temporal_leakage(spark, data_root):
    prices = read_prices(spark, f"{data_root}/sf0.01")
    scored = predict_repricing_risk(prices, CUTOFF).toPandas()
    pairwise_diffs = np.subtract.outer(
        *(scored.risk[scored.repriced == label].values for label in (True, False))
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 > 0.7
    pre_cutoff_df = prices.where("year(effective_start_date) < 2025").drop(
        "last_seen_utc"
    )
    pre_cutoff_risk = collect_as_dict(
        predict_repricing_risk(pre_cutoff_df, CUTOFF), "meter_id", "risk"
    )
    assert pre_cutoff_risk == pytest.approx(
        dict(zip(scored.meter_id, scored.risk)), abs=1e-9
    )


@pytest.mark.parametrize(
    "starts", [["2024-12-31"], ["2020-01-01"], ["2020-01-01", "2024-06-01"]]
)
def test_risk_handles_empty_or_single_class_training_data(prices, starts):
    df = prices(
        *(price(start=start) for start in starts),
        price(start="2025-01-01"),
        price("later"),
    )
    (meter,) = predict_repricing_risk(df, CUTOFF).collect()
    assert (meter.past_versions, meter.repriced) == (len(starts), True)
    assert 0 <= meter.risk <= 1


def test_service_rates_support_high_cardinality(spark):
    training = spark.range(20_000).selectExpr(
        "string(id) AS service", "double(id % 2) AS label"
    )
    rates = (
        with_service_rates(training, training)
        .select("label", "service_rate")
        .distinct()
    )
    assert collect_as_dict(rates, "label", "service_rate") == pytest.approx(
        {0: 10 / 21, 1: 11 / 21}
    )


def test_family_classifier_supports_large_vocabulary(spark, prices, split_heavy_keys):
    meters = spark.range(4 * 70_000).selectExpr(
        "string(id) AS meter_id",
        "'USD' AS currency_code",
        "concat('word', id DIV 4) AS product_name",
        "string(id DIV 4 % 5) AS service_family",
    )
    predictions = predict_families(
        meters.to(prices().schema), expr("int(meter_id) % 4 = 0")
    )
    assert predictions.where("actual_family = predicted_family").count() == 70_000


def test_family_classifier_generalizes_to_unseen_products(spark, data_root):
    predictions = estimates.service_family_classifier(
        spark, f"{data_root}/sf0.1"
    ).toPandas()
    labeled = predictions.dropna(subset="actual_family")
    assert (
        len(labeled) < len(predictions) and predictions.predicted_family.notna().all()
    )
    assert (labeled.actual_family == labeled.predicted_family).mean() > 0.95


def test_family_classifier_handles_edge_case_names_and_no_training_data(prices):
    unlabeled = [price("x", meter_name="DISK space"), price("y")]
    assert values(predict_families(prices(*unlabeled)), "predicted_family") == [
        (None,),
        (None,),
    ]
    labeled = [
        price("a", meter_name="Disk Space", service_family="Storage "),
        price("b", service_family=""),
    ]
    predictions = predict_families(prices(*unlabeled, *labeled))
    assert collect_as_dict(predictions, "meter_id", "predicted_family") == {
        "x": "storage",
        "y": "",
    }


def test_clusters_converge_with_low_inertia(spark, data_root):
    clustered = estimates.price_path_clusters(spark, f"{data_root}/sf0.01").toPandas()
    features = clustered.filter(like="move_")
    centroids = features.groupby(clustered.cluster_id).mean().values
    distances = ((features.values[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[clustered.index, clustered.cluster_id].sum()
        < 0.35 * ((features - features.mean()) ** 2).values.sum()
    )
    assert (distances.argmin(axis=1) == clustered.cluster_id).mean() > 0.99


def test_price_changes_are_clipped_and_identical_paths_share_cluster(prices):
    df = prices(
        *(
            price(meter, "2023-01-01")
            for meter in ("flat", "also flat", "soaring", "freed")
        ),
        price("soaring", "2025-01-01", 100),
        price("freed", "2025-06-01", None),
        price("late", "2023-01-02"),
    )
    paths = {
        row[0]: row[1:] for row in cluster_price_paths(df, range(2023, 2027)).collect()
    }
    assert set(paths) == {"flat", "also flat", "soaring"}
    assert paths["flat"] == paths["also flat"]
    assert (
        paths["soaring"][:3] == (0, 0.5, 0.5)
        and paths["soaring"][3] != paths["flat"][3]
    )


def test_region_factors_match_full_least_squares_fit(prices):
    rng = random.Random(0)
    regions = ["", "a", "b", "c", "lonely"]
    num_skus = 12
    observations = [
        (rng.randrange(num_skus - 1), rng.randrange(4), rng.randrange(1, 999))
        for _ in range(60)
    ]
    observations.append((num_skus - 1, 4, 50))
    one_hot = np.identity(num_skus + len(regions))
    design = [
        one_hot[sku] + one_hot[num_skus + region] for sku, region, _ in observations
    ] + list(one_hot[num_skus:])
    targets = [np.log(amount) for *_, amount in observations] + [0] * len(regions)
    effects = np.linalg.lstsq(np.array(design), np.array(targets))[0][num_skus:]
    df = prices(
        *(
            price(
                f"m{i}",
                amount=amount,
                sku_id=str(sku),
                arm_region_name=f"{regions[region].upper()} ",
            )
            for i, (sku, region, amount) in enumerate(observations)
        ),
        price("no region", sku_id="0"),
    ).fillna("Consumption", ["price_type"])
    factors = collect_as_dict(fit_region_price_factors(df), "region", "price_factor")
    assert factors == pytest.approx(dict(zip(regions, np.exp(effects))), rel=1e-9)


def test_successors_are_ranked_by_name_match_then_price_distance(
    table, prices, split_heavy_keys
):
    runs = table("snapshot_runs", *(run(day, started=day) for day in LOAD_DATES))

    def make_meter(
        meter_id,
        product,
        sku,
        amount,
        start="2024-08-15",
        seen="2025-10-02",
        region="north",
    ):
        return price(
            meter_id,
            start,
            amount,
            seen=seen,
            product_name=product,
            sku_name=sku,
            arm_region_name=region,
        )

    def make_retired_meter(meter_id, product, amount=10):
        return make_meter(
            meter_id, product, f"{product}4 g2", amount, "2023-01-01", "2024-07-02"
        )

    df = prices(
        make_retired_meter("renewed", "A"),
        make_meter("next", "A", "A4 g3", 14),
        make_meter("nearer but resized", "A", "A8 g2", 10),
        make_retired_meter("crowded", "B", "10.4"),
        *(make_meter(f"b{amount}", "b ", "B4 G2", amount) for amount in range(1, 40)),
        make_retired_meter("alone", "C"),
        make_meter("elsewhere", "C", "C4 g2", 10, region="south"),
        make_meter("too dear", "C", "C4 g2", 21),
        make_meter("too old", "C", "C4 g2", 10, start="2023-01-01"),
        make_meter("too late", "C", "C4 g2", 10, start="2025-06-01"),
        make_retired_meter("free", "D", 0),
        make_meter("still free", "D", "D4 g2", None),
    )
    assert values(
        match_meter_successors(df, runs), "meter_id", "successor_meter_id", "matched_by"
    ) == [
        ("alone", None, None),
        ("crowded", "b10", "same_names"),
        ("free", "still free", "same_names"),
        ("renewed", "next", "next_generation"),
    ]


def test_fuzzy_matching_finds_reworded_names_among_similar_candidates(table, prices):
    runs = table("snapshot_runs", *(run(day, started=day) for day in LOAD_DATES))
    original = (
        "Docuvane Corkemras SGg4 Dedicated",
        "Standard SG4 g4",
        "SG4 g4 Query Units",
    )
    name_variants = {
        "shortened": ("D Corkemr SGg4 Dedic.", "Std SG4 g4", "SG4 g4 Query Units"),
        "reordered": (
            "Dedicated SGg4 Corkemras Docuvane",
            "g4 SG4 Standard",
            "Query Units SG4 g4",
        ),
        "misspelt": (
            "Docuvane Crokemras SGg4 Dedicated",
            "Standrad SG4 g4",
            "SG4 g4 Querry Units",
        ),
        "extended": (f"{original[0]} II", f"{original[1]} II", "SG4 g4 II Query Units"),
        "rebranded": (
            "Paperly Corkemras SGg4 Lite",
            "Core SG4 g4",
            "SG4 g4 Query Units",
        ),
    }
    resized = tuple(name.replace("SG4", "SG8") for name in original)
    unrelated = ("Frostbin Archive Nuvlor Series", "Basic B4 g4", "B4 g4 Data Kept")

    def make_meter(
        name, region, names, amount=10, start="2024-08-15", seen="2025-10-02"
    ):
        name_fields = dict(zip(["product_name", "sku_name", "meter_name"], names))
        return price(
            f"{name} {region}",
            start,
            amount,
            seen=seen,
            arm_region_name=region,
            **name_fields,
        )

    rows = []
    for variant, names in name_variants.items():
        rows += [make_meter("old", variant, original, 10, "2023-01-01", "2024-07-02")]
        rows += [
            make_meter("new", variant, names, 12),
            make_meter("resized", variant, resized),
        ]
        rows += [make_meter(f"unrelated {n}", variant, unrelated) for n in range(30)]
    matches = match_meter_successors(prices(*rows), runs)
    assert values(matches, "meter_id", "successor_meter_id", "matched_by") == [
        (f"old {variant}", f"new {variant}", "reworded")
        for variant in sorted(name_variants)
    ]


TOKEN_SET_SCHEMA = "scope int, record int, tokens array<string>"


def test_similarity_join_matches_brute_force(spark, split_heavy_keys):
    rng = random.Random(0)
    token_sets = [
        (n % 2, n, sorted(set(rng.choices("aaabbcdefghijk", k=n % 9))))
        for n in range(160)
    ]
    queries = token_sets[:80]
    candidates = token_sets[80:]
    expected = []
    for scope, query_id, query_tokens in queries:
        scores = [
            (
                round(
                    len({*query_tokens} & {*candidate_tokens})
                    / len({*query_tokens, *candidate_tokens})
                    * (candidate_id / 163),
                    6,
                ),
                candidate_id,
            )
            for candidate_scope, candidate_id, candidate_tokens in candidates
            if scope == candidate_scope
            and query_tokens
            and (query_id + candidate_id) % 3
        ]
        if scores and max(scores)[0] >= 0.3:
            expected.append((query_id, *max(scores)))
    input_dfs = (
        spark.createDataFrame(rows, TOKEN_SET_SCHEMA) for rows in (queries, candidates)
    )
    weight = expr("if((seeker + offer) % 3 = 0, NULL, offer / 163)")
    matches = find_best_matches(
        *input_dfs, [0.6, 0.3], weight, -col("offer"), tile_sets=3
    )
    assert values(matches, "seeker", "score", "offer") == expected


def test_similarity_join_avoids_pair_explosion_on_hot_tokens(spark):
    token_sets = [(0, n, ["a", "b", "c", str(n)]) for n in range(2000)]
    input_dfs = [
        spark.createDataFrame(rows, TOKEN_SET_SCHEMA)
        for rows in (token_sets[:1000], token_sets[1000:])
    ]

    def check_matches():
        matches = find_best_matches(
            *input_dfs, [0.5], lit(1), expr("abs(offer - seeker - 1000)")
        )
        assert values(matches, "seeker", "offer") == [
            (n, n + 1000) for n in range(1000)
        ]

    assert measure_work(spark, check_matches).rows_shuffled < 50_000


def test_token_sets_are_not_shuffled_per_token(spark):
    token_sets = [
        (0, n, [f"{n % 200}-{token}" for token in range(100)]) for n in range(400)
    ]
    input_dfs = [
        spark.createDataFrame(rows, TOKEN_SET_SCHEMA)
        for rows in (token_sets[:200], token_sets[200:])
    ]

    def check_matches():
        matches = find_best_matches(*input_dfs, [0.4], lit(1), col("offer"))
        assert values(matches, "seeker", "offer") == [(n, n + 200) for n in range(200)]

    assert measure_work(spark, check_matches).rows_shuffled < 2 * len(token_sets)


def test_compressible_token_sets_are_not_collected_to_driver(spark):
    tokens_expr = "transform(sequence(1, 300), n -> string(n)) AS tokens"
    df = spark.range(4000).selectExpr("id DIV 4 AS scope", "id AS record", tokens_expr)

    def check_matches():
        matches = find_best_matches(df, df, [0.99], lit(1), expr("abs(offer - seeker)"))
        assert matches.where("offer = seeker AND score = 1").count() == 4000

    task_metrics = [
        event["Task Metrics"]
        for event in capture_spark_events(spark, check_matches)
        if "Task Metrics" in event
    ]
    assert max(metrics["Result Size"] for metrics in task_metrics) < 50_000


def test_successors_match_brute_force(table, prices, split_heavy_keys):
    rng = random.Random(0)
    dates = ["2023-06-01", *(f"{load_date[:8]}20" for load_date in LOAD_DATES)]
    meters = []
    for i in range(400):
        start_idx, end_idx = sorted(rng.choices(range(len(dates)), k=2))
        names = rng.choice("AB"), rng.choice("KP"), rng.choice("248"), rng.choice("12")
        meters.append(
            (f"m{i}", start_idx, end_idx, round(2 ** rng.uniform(0, 40), 4), names)
        )

    def find_name_rule(old, new):
        rules = {
            "same_names": old == new,
            "next_generation": old[:3] == new[:3],
            "reworded": old[2:] == new[2:] and (old[0] == new[0] or old[1] == new[1]),
            "moved_product": old[1:] == new[1:],
            "resized": old[:2] == new[:2],
            "same_product": old[0] == new[0],
        }
        return next(
            ((rank, rule) for rank, rule in enumerate(rules) if rules[rule]), None
        )

    def find_expected_successor(last_load, last_price, last_names):
        candidates = [
            (rule, abs(np.log(amount / last_price)), meter)
            for meter, start_idx, end_idx, amount, names in meters
            if start_idx > 0 and abs(start_idx - last_load) <= 1 and end_idx > last_load
            if 0.5 <= amount / last_price <= 2
            and (rule := find_name_rule(last_names, names))
        ]
        (_, rule), _, meter = min(candidates, default=((0, None), 0, None))
        return meter, rule

    df = prices(
        *(
            price(
                meter,
                dates[start_idx],
                amount,
                seen=dates[end_idx],
                product_name=names[0],
            )
            | {"sku_name": "{}{} g{}".format(*names[1:])}
            for meter, start_idx, end_idx, amount, names in meters
        )
    )
    runs = table("snapshot_runs", *(run(day, started=day) for day in LOAD_DATES))
    matches = values(
        match_meter_successors(df, runs), "meter_id", "successor_meter_id", "matched_by"
    )
    assert len({rule for _, _, rule in matches}) == 6
    assert matches == sorted(
        (meter, *find_expected_successor(end_idx, amount, names))
        for meter, _, end_idx, amount, names in meters
        if end_idx < len(LOAD_DATES)
    )


def test_meter_ids_are_not_shuffled_per_rule(spark, table, prices):
    # Use synthetic, incompressible IDs so that they dominate the shuffle size.
    ids = [random.Random(n).randbytes(2000).hex() for n in range(400)]
    retired_ids, successor_ids = ids[:200], ids[200:]
    df = prices(
        *(
            price(meter, start, seen=seen, product_name=f"p{n}", sku_name=f"s{n}")
            for meters, start, seen in (
                (retired_ids, "2023-06-01", "2024-07-20"),
                (successor_ids, "2024-07-20", "2025-10-20"),
            )
            for n, meter in enumerate(meters)
        )
    )
    runs = table("snapshot_runs", *(run(day, started=day) for day in LOAD_DATES))

    def check_matches():
        matches = collect_as_dict(
            match_meter_successors(df, runs), "meter_id", "successor_meter_id"
        )
        assert matches == dict(zip(retired_ids, successor_ids))

    assert measure_shuffle_bytes(spark, check_matches) < 4 * sum(map(len, ids))
