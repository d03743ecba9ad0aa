"""Table schemas, keys and constraints for the price store.

All timestamps are timezone-naive UTC. Schemas are always declared, never inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(38, 10)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `columns`, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Keys for a price version, a price series (all versions) and a pull (one currency of a snapshot).
PRICE_KEY = ["meter_id", "effective_start_date", "currency_code"]
SERIES_KEY = ["meter_id", "currency_code"]
PULL_KEY = ["snapshot_id", "currency_code"]

RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

BASE_CURRENCY = "USD"
DEFAULT_CURRENCIES = ("USD", "EUR")
CATALOG_CURRENCIES = ("USD", "EUR", "GBP", "CHF", "AUD", "JPY")

# Maximum string length per column, in code points, excluding trailing spaces.
ITEM_TEXT_LIMITS = {
    "meter_id": 100,
    "unit_of_measure": 100,
    "arm_region_name": 200,
    "location_name": 200,
    "product_id": 100,
    "product_name": 500,
    "sku_id": 200,
    "sku_name": 200,
    "service_id": 100,
    "service_name": 200,
    "service_family": 200,
    "meter_name": 300,
    "arm_sku_name": 200,
    "reservation_term": 50,
    "price_type": 50,
    "availability_id": 100,
}
RUN_TEXT_LIMITS = {"snapshot_id": 8, "currency_code": 10}

PRICE_ITEM_SCHEMA = build_schema(
    meter_id=STRING,
    effective_start_date=TIMESTAMP_NTZ,
    currency_code=STRING,
    retail_price=MONEY,
    unit_price=MONEY,
    unit_of_measure=STRING,
    arm_region_name=STRING,
    location_name=STRING,
    product_id=STRING,
    product_name=STRING,
    sku_id=STRING,
    sku_name=STRING,
    service_id=STRING,
    service_name=STRING,
    service_family=STRING,
    meter_name=STRING,
    arm_sku_name=STRING,
    reservation_term=STRING,
    price_type=STRING,
    is_primary_meter_region=BOOLEAN,
    tier_minimum_units=MONEY,
    availability_id=STRING,
)
DECIMAL_COLUMNS = [field.name for field in PRICE_ITEM_SCHEMA if field.dataType == MONEY]

# Raw item fields from the feed. The currency is excluded because it comes from the request.
RAW_ITEM_SCHEMA = build_schema(
    **{
        field.name: BOOLEAN if field.dataType == BOOLEAN else STRING
        for field in PRICE_ITEM_SCHEMA
        if field.name != "currency_code"
    }
)

FEED_PAGES_SCHEMA = build_schema(
    page_id=LONG,
    snapshot_id=STRING,
    currency_code=STRING,
    page_url=STRING,
    is_start=BOOLEAN,
    fetched_utc=TIMESTAMP_NTZ,
    body=STRING,
)
FEED_ITEMS_SCHEMA = build_schema(
    build_schema(
        page_id=LONG,
        item_pos=INT,
        snapshot_id=STRING,
        currency_code=STRING,
        fetched_utc=TIMESTAMP_NTZ,
    ),
    RAW_ITEM_SCHEMA,
)
RETAIL_PRICES_SCHEMA = build_schema(PRICE_ITEM_SCHEMA, last_seen_utc=TIMESTAMP_NTZ)
SNAPSHOT_MAP_SCHEMA = build_schema(
    meter_id=STRING,
    effective_start_date=TIMESTAMP_NTZ,
    currency_code=STRING,
    snapshot_id=STRING,
)
SNAPSHOT_RUNS_SCHEMA = build_schema(
    snapshot_id=STRING,
    currency_code=STRING,
    started_utc=TIMESTAMP_NTZ,
    finished_utc=TIMESTAMP_NTZ,
    status=STRING,
    item_count=LONG,
)
RUN_DIAGNOSTICS_SCHEMA = build_schema(
    diagnostic_id=LONG, function_name=STRING, message=STRING, created_utc=TIMESTAMP_NTZ
)
PRICE_SEARCHES_SCHEMA = build_schema(
    search_id=LONG, search_text=STRING, currency_code=STRING, max_rows=INT
)
METER_USAGE_SCHEMA = build_schema(
    usage_id=LONG,
    account_id=LONG,
    meter_id=STRING,
    currency_code=STRING,
    used_utc=TIMESTAMP_NTZ,
    quantity=DecimalType(18, 4),
)
SERVICE_RESPONSES = build_schema(
    response_id=LONG,
    currency_code=STRING,
    page_url=STRING,
    is_start=BOOLEAN,
    http_status=INT,
    wait_ms=INT,
    body=STRING,
)

PAGE_LOG = build_schema(
    StructType([field for field in FEED_PAGES_SCHEMA if field.name != "body"]),
    readable=BOOLEAN,
    item_count=INT,
    next_page_link=STRING,
)
# Per-page download metadata: the attempt number and the number of page chains in the pull.
DOWNLOAD_METADATA = build_schema(attempt=LONG, start_urls=INT)
DOWNLOADED_PAGES = build_schema(FEED_PAGES_SCHEMA, DOWNLOAD_METADATA)
STREAMED_PAGES = build_schema(PAGE_LOG, DOWNLOAD_METADATA)
WINNING_ITEM_POSITIONS = build_schema(SNAPSHOT_MAP_SCHEMA, page_id=LONG, item_pos=INT)
REJECTED_ITEMS = build_schema(
    FEED_ITEMS_SCHEMA,
    problems=ArrayType(build_schema(column_name=STRING, problem=STRING)),
)
REJECTED_PAGES = build_schema(FEED_PAGES_SCHEMA, problem=STRING)
PULLS = build_schema(snapshot_id=STRING, currency_code=STRING)

# Name columns used for data skipping in the clustered price table, which also stores their hashes.
CLUSTERING_NAME_COLUMNS = (
    "arm_region_name",
    "service_name",
    "product_name",
    "sku_name",
)
CLUSTERED_PRICES = build_schema(
    RETAIL_PRICES_SCHEMA,
    start_micros=LONG,
    **{f"{name}_hash": INT for name in CLUSTERING_NAME_COLUMNS},
)

SEARCH_NAMES = build_schema(name=STRING, name_id=LONG)
NAME_POSTINGS = build_schema(trigram=STRING, name_id=LONG)
TRIGRAM_COUNTS = build_schema(trigram=STRING, holders=LONG)
PRICES_BY_NAME = build_schema(
    currency_code=STRING, name=STRING, place=LONG, meter_id=STRING, retail_price=MONEY
)

METER_NUMBERS = build_schema(meter_id=STRING, meter_no=LONG)
PARTIAL_SUMMARIES = build_schema(
    currency_code=STRING,
    prices_write=STRING,
    is_paid=BOOLEAN,
    service_family=STRING,
    service_name=STRING,
    arm_region_name=STRING,
    bucket=LONG,
    meters=BinaryType(),
    versions=LONG,
    price_sum=MONEY,
    min_price=MONEY,
    max_price=MONEY,
    last_seen_utc=TIMESTAMP_NTZ,
)

OFFER = build_schema(
    meter_id=STRING,
    effective_start_date=TIMESTAMP_NTZ,
    currency_code=STRING,
    price_type=STRING,
    reservation_term=STRING,
    arm_region_name=STRING,
    sku_id=STRING,
    tier_minimum_units=MONEY,
)
OFFER_INTERVALS = build_schema(
    OFFER,
    from_snapshot_id=STRING,
    to_snapshot_id=STRING,
    retail_price=MONEY,
    end_reason=STRING,
)

TABLE_SCHEMAS = {
    "feed_pages": FEED_PAGES_SCHEMA,
    "feed_items": FEED_ITEMS_SCHEMA,
    "retail_prices": RETAIL_PRICES_SCHEMA,
    "snapshot_map": SNAPSHOT_MAP_SCHEMA,
    "snapshot_runs": SNAPSHOT_RUNS_SCHEMA,
    "run_diagnostics": RUN_DIAGNOSTICS_SCHEMA,
    "price_searches": PRICE_SEARCHES_SCHEMA,
    "meter_usage": METER_USAGE_SCHEMA,
    "service_responses": SERVICE_RESPONSES,
    "reissued_prices": RETAIL_PRICES_SCHEMA,
}
