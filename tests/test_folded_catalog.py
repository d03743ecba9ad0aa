"""SQL tests for catalog objects whose name columns ignore case and trailing spaces."""

import pytest

from ratebook.functions.names import CASE_INSENSITIVE_COLLATION, is_name_column
from ratebook.plans import catalog
from ratebook.plans.folded_catalog import FOLDED_OBJECTS, create_folded_objects
from ratebook.schemas import TABLE_SCHEMAS
from ratebook.sources.inputs import read_tables
from ratebook.sources.store import PriceStore
from tests.support import (
    arrow_table,
    snapshot_map_row,
    price,
    run,
    values,
    write_tables,
)

FAMILIES = [
    "Compute",
    "compute",
    "COMPUTE  ",
    " Compute",
    "Cömpute",
    "Analytics",
    "",
    " ",
    None,
]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> PriceStore:
    data_dir = write_tables(
        tmp_path_factory.mktemp("folded"),
        retail_prices=[
            price(f"m{n}", service_family=name) for n, name in enumerate(FAMILIES)
        ],
        snapshot_map=[
            snapshot_map_row(meter, "202601") for meter in ("m0", "m2", "m3")
        ],
        snapshot_runs=[run(status="succeeded ", count=5)],
    )
    store = PriceStore(spark, data_dir, seed_dir=data_dir)
    for _ in range(2):
        catalog.publish(store, "folded")
        create_folded_objects(spark, "folded")
    return store


@pytest.fixture
def analyst(spark, published):
    session = spark.newSession()
    session.sql("USE folded")
    return session


@pytest.mark.parametrize(
    "condition, meters",
    [
        ("service_family = 'cOMPUTE '", "012"),
        ("service_family IN ('CÖMPUTE', '')", "467"),
        ("service_family >= 'a' AND service_family <= 'COMPUTE'", "0125"),
        ("name_like(service_family, 'c_m%TE')", "0124"),
        ("meter_id = 'M0' OR currency_code = 'usd'", ""),
    ],
)
def test_filters_ignore_case_and_trailing_spaces_only_in_name_columns(
    analyst, condition, meters
):
    result_df = analyst.sql(
        f"SELECT meter_id FROM folded_current_prices WHERE {condition}"
    )
    assert values(result_df) == [(f"m{number}",) for number in meters]


def test_grouping_ordering_and_joins_use_collation(analyst):
    count_query = "SELECT count(*) FROM folded_retail_prices GROUP BY service_family"
    ordered_counts = analyst.sql(f"{count_query} ORDER BY service_family").collect()
    assert [count for (count,) in ordered_counts] == [1, 2, 1, 1, 3, 1]
    joined_df = analyst.sql(
        "SELECT meter_id, meter_count FROM folded_snapshot_prices('202601') "
        "JOIN folded_service_pricing_summary USING (service_family)"
    )
    assert values(joined_df) == [("m0", 3), ("m2", 3), ("m3", 1)]


@pytest.mark.parametrize(
    "source", [*FOLDED_OBJECTS, "snapshot_prices('202601', 'USD')"]
)
def test_folded_objects_match_source_rows_and_collate_all_name_columns(analyst, source):
    source_df, folded_df = (
        analyst.sql(f"SELECT * FROM {prefix}{source}") for prefix in ("", "folded_")
    )
    assert values(folded_df) == values(source_df) != []
    collated_columns = [
        name for name, dtype in folded_df.dtypes if CASE_INSENSITIVE_COLLATION in dtype
    ]
    assert collated_columns == list(filter(is_name_column, source_df.columns)) != []
    assert not any(CASE_INSENSITIVE_COLLATION in dtype for _, dtype in source_df.dtypes)


def test_folded_objects_reflect_subsequent_writes(spark, published):
    new_runs = arrow_table(
        "snapshot_runs", [run(status="succeeded "), run("202604", "EUR")]
    )
    published.runs.replace(
        spark.createDataFrame(new_runs, TABLE_SCHEMAS["snapshot_runs"])
    )
    runs_df = spark.newSession().table("folded.folded_snapshot_run_summary")
    assert runs_df.filter("status = 'Succeeded'").count() == 2


def test_folded_temp_views_match_all_case_and_trailing_space_variants(spark, data_root):
    session = spark.newSession()
    catalog.register_temp_objects(
        *read_tables(session, f"{data_root}/sf0.01", *catalog.TABLES)
    )
    create_folded_objects(session)
    count_exprs = [
        f"count_if(service_family = '{name}')"
        for name in ("Compute", "compute", "Compute ")
    ]
    reference_expr = "count_if(lower(rtrim(service_family)) = 'compute')"
    exact_count, family_count = (
        session.table("current_prices")
        .selectExpr(count_exprs[0], reference_expr)
        .first()
    )
    assert set(
        session.table("folded_current_prices").selectExpr(count_exprs).first()
    ) == {family_count}
    assert family_count > exact_count
