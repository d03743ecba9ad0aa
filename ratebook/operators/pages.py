"""Parse the feed's JSON pages and check each pull for completeness.

A page is a JSON object with an `Items` array and a `NextPageLink`. It is unreadable if its body
is missing or is not a single complete JSON object, or if `Items` is not an array. An unreadable
page is rejected entirely, whereas an invalid value inside an item affects only that field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    regexp_replace,
)

from ratebook.schemas import (
    FEED_PAGES_SCHEMA,
    DECIMAL_COLUMNS,
    PULL_KEY,
    RAW_ITEM_SCHEMA,
    REJECTED_PAGES,
)


def _to_camel_case(column: str) -> str:
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


# Maps each raw item column to its source JSON field.
ITEM_JSON_FIELDS = {
    column: _to_camel_case(column) for column in RAW_ITEM_SCHEMA.names
} | {
    "location_name": "location",
    "price_type": "type",
}

PAGE_HEADER_COLUMNS = [name for name in FEED_PAGES_SCHEMA.names if name != "body"]
PAGE_METADATA_COLUMNS = [
    *PAGE_HEADER_COLUMNS,
    "readable",
    "item_count",
    "next_page_link",
]

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_PLACEHOLDER_ITEM_DDL = "struct<unread: string>"
_RAW_ITEM_DDL = (
    f"struct<{', '.join(f'{field}: string' for field in ITEM_JSON_FIELDS.values())}>"
)
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_HIGH_PRECISION_LOOKAHEAD = r"(?=-?(?:[\d.]{16}|[\d.]++[eE]))"


def scan_pages(pages: DataFrame) -> DataFrame:
    """Return distinct pages with their `PAGE_METADATA_COLUMNS`, `body` and `problem`.

    `body` and `problem` are null for readable pages. Parsing happens before deduplication, so
    readable bodies are never shuffled.
    """
    return _parse_pages(pages, _PLACEHOLDER_ITEM_DDL).drop("items").distinct()


def get_page_metadata(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each distinct page's source, `readable` flag, item count and next-page link."""
    return (
        _parse_pages(pages, _PLACEHOLDER_ITEM_DDL)
        .select(*PAGE_METADATA_COLUMNS, *extra_columns)
        .distinct()
    )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per raw item, with the `scan_pages` columns and no shuffle.

    A page without items yields one row with a null `item_pos`, so a single pass over the JSON
    serves `extract_items`, `extract_page_metadata` and `unreadable_pages`. Duplicate pages yield
    duplicate rows, which downstream load steps ignore at no extra cost.
    """
    field_exprs = (
        f"try_cast(item.{ITEM_JSON_FIELDS[field.name]} AS {field.dataType.simpleString()}) "
        f"AS {field.name}"
        for field in RAW_ITEM_SCHEMA
    )
    return (
        _parse_pages(pages, _RAW_ITEM_DDL, _quote_high_precision_numbers("body"))
        .selectExpr("*", "posexplode_outer(items) AS (item_pos, item)")
        .selectExpr("*", *field_exprs)
        .drop("items", "item")
    )


def extract_items(exploded_pages: DataFrame) -> DataFrame:
    """Extract the raw items from exploded pages."""
    page_columns = ["page_url", "is_start", "readable", "item_count", "next_page_link"]
    return exploded_pages.filter("item_pos IS NOT NULL").drop(
        *page_columns, "body", "problem"
    )


def extract_page_metadata(exploded_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract distinct page metadata and any page-level `extra_columns` from exploded pages."""
    first_rows = exploded_pages.filter("item_pos IS NULL OR item_pos = 0")
    return first_rows.select(*PAGE_METADATA_COLUMNS, *extra_columns).distinct()


def unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Filter scanned or exploded pages to the unreadable ones, with their raw body and problem."""
    return parsed_pages.filter("NOT readable").select(REJECTED_PAGES.names)


def compute_pull_progress(
    page_metadata: DataFrame, chain_count_sql: str = "1"
) -> DataFrame:
    """Summarize the pages received for each pull and flag whether the pull is complete.

    A complete pull has a start page for each pagination chain, no unreadable pages and no dangling
    links. `chain_count_sql` is a SQL expression for the expected number of chains. Links are
    matched to pages by grouping on the URL, which is safe however many rows share one.
    """
    page_sql = f"struct(is_start, readable, item_count, fetched_utc, {chain_count_sql} AS chains)"
    url_references = page_metadata.selectExpr(
        *PULL_KEY,
        f"stack(2, page_url, {page_sql}, next_page_link, NULL) AS (url, page)",
    ).filter("url IS NOT NULL")
    url_stats = url_references.groupBy(*PULL_KEY, "url").agg(
        expr("count(page) AS pages"),
        expr("count_if(page IS NULL) AS links"),
        expr("count_if(page.is_start) AS starts"),
        expr("max(page.chains) AS chains"),
        expr("count_if(NOT page.readable) AS unreadable"),
        expr("sum(coalesce(page.item_count, 0)) AS items"),
        expr("min(page.fetched_utc) AS first_fetched"),
        expr("max(page.fetched_utc) AS last_fetched"),
    )
    is_complete = expr(
        "sum(starts) >= max(chains) AND sum(unreadable) = 0 AND min(pages) > 0"
    )
    return url_stats.groupBy(PULL_KEY).agg(
        expr("sum(pages) AS pages"),
        expr("sum(unreadable) AS unreadable_pages"),
        expr("sum(items) AS item_count"),
        expr("sum(if(pages = 0, links, 0)) AS open_links"),
        is_complete.alias("is_complete"),
        expr("min(first_fetched) AS first_fetched_utc"),
        expr("max(last_fetched) AS last_fetched_utc"),
    )


def compute_latest_attempt_progress(page_log: DataFrame) -> DataFrame:
    """Compute the progress of each pull's latest attempt from a `STREAMED_PAGES` log.

    A missing start page leaves no dangling link, so it can only be detected through `start_urls`.
    Pages without download metadata are treated as one attempt with at least one pagination chain.
    """
    page_log = page_log.fillna({"attempt": 0, "start_urls": 1}).distinct()
    latest_attempts = page_log.groupBy(PULL_KEY).agg(F.max("attempt").alias("attempt"))
    return compute_pull_progress(
        page_log.join(broadcast(latest_attempts), [*PULL_KEY, "attempt"]), "start_urls"
    )


def count_json_field_types(pages: DataFrame) -> DataFrame:
    """Count items by snapshot, JSON field name and JSON value type."""
    # Items have few distinct schemas, so aggregating by schema first leaves few rows to explode.
    page_schema_counts = (
        _parse_pages(pages, "map<string, variant>")
        .selectExpr(
            "snapshot_id", "page_id", "posexplode_outer(items) AS (item_pos, item)"
        )
        .groupBy(
            "snapshot_id",
            "page_id",
            expr("reverse(map_keys(item)) AS names"),
            expr(
                "reverse(transform(map_values(item), v -> schema_of_variant(v))) AS types"
            ),
        )
        .agg(
            expr("count(*) AS deliveries"),
            expr("count_if(item_pos = 0) AS first_items"),
        )
    )
    # A page's delivery count equals the number of times its first item appears.
    schema_counts = (
        page_schema_counts.withColumn(
            "copies", expr("sum(first_items) OVER (PARTITION BY page_id)")
        )
        .filter("copies > 0")
        .groupBy("snapshot_id", "names", "types")
        .agg(expr("sum(deliveries DIV copies) AS count"))
    )
    # If an item has duplicate JSON keys, use the last value.
    field_types = schema_counts.withColumn(
        "member_name", explode(array_distinct("names"))
    ).withColumn("sql_type", expr("types[int(array_position(names, member_name)) - 1]"))
    json_kind = expr(
        "CASE substring_index(sql_type, '<', 1) WHEN 'STRING' THEN 'string' "
        "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' WHEN 'ARRAY' THEN 'array' "
        "WHEN 'OBJECT' THEN 'object' ELSE 'number' END"
    )
    return (
        field_types.groupBy("snapshot_id", "member_name", json_kind.alias("json_kind"))
        .agg(F.sum("count").alias("item_count"))
        .withColumn("is_stored", col("member_name").isin(*ITEM_JSON_FIELDS.values()))
    )


def _parse_pages(
    pages: DataFrame, item_type: str, json_column: Column | None = None
) -> DataFrame:
    """Parse each page into its metadata, `problem` and an `items` array of `item_type`.

    If given, `json_column` is parsed instead of the body, and the raw body is left unmodified.
    """

    def build_parse_sql(element_type: str) -> str:
        # Spark ignores content after the first JSON value; an envelope makes it a parse error.
        envelope = """concat('{"pages":[', json, '],"closed":true}')"""
        page_ddl = f"struct<Items: array<{element_type}>, NextPageLink: string>"
        schema = f"pages array<{page_ddl}>, closed boolean, _corrupt_record string"
        return f"from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})"

    def is_single_object(column: str) -> str:
        return (
            f"{column}._corrupt_record IS NULL AND {column}.closed "
            f"AND size({column}.pages) = 1 AND get({column}.pages, 0) IS NOT NULL"
        )

    # A non-object element in Items fails the direct parse. Only pages that fail are reparsed,
    # with each element as a string, so that just the invalid element ends up empty.
    page_sql = f"""
        CASE WHEN {is_single_object("direct")} THEN get(direct.pages, 0)
             WHEN {is_single_object("retried")} THEN struct(
                 transform(get(retried.pages, 0).Items, x -> from_json(x, '{item_type}')) AS Items,
                 get(retried.pages, 0).NextPageLink AS NextPageLink)
        END"""
    problem_sql = """
        CASE WHEN body IS NULL THEN 'no_body'
             WHEN page IS NULL THEN 'malformed'
             WHEN page.Items IS NOT NULL THEN NULL
             WHEN array_contains(json_object_keys(body), 'Items') THEN 'null_items'
        END"""
    fallback_sql = (
        f"if(direct._corrupt_record IS NULL, NULL, {build_parse_sql('string')})"
    )
    return (
        pages.withColumn("json", col("body") if json_column is None else json_column)
        .selectExpr("*", f"{build_parse_sql(item_type)} AS direct")
        .selectExpr("*", f"{fallback_sql} AS retried")
        .selectExpr("*", f"{page_sql} AS page")
        .selectExpr("*", f"{problem_sql} AS problem")
        .selectExpr(
            *PAGE_HEADER_COLUMNS,
            *(name for name in pages.columns if name not in FEED_PAGES_SCHEMA.names),
            "problem IS NULL AS readable",
            "if(problem IS NULL, coalesce(array_size(page.Items), 0), NULL) AS item_count",
            "if(problem IS NULL, nullif(page.NextPageLink, ''), NULL) AS next_page_link",
            "if(problem IS NULL, NULL, body) AS body",
            "problem",
            "page.Items AS items",
        )
    )


def _quote_high_precision_numbers(body: Column | str) -> Column:
    """Quote prices in the JSON that could lose precision as a double.

    Spark converts JSON numbers to string columns via a double, but reads JSON strings verbatim.
    """
    fields_pattern = "|".join(ITEM_JSON_FIELDS[column] for column in DECIMAL_COLUMNS)
    pattern = rf'"({fields_pattern})"\s*:\s*{_HIGH_PRECISION_LOOKAHEAD}({_JSON_NUMBER_PATTERN})'
    return regexp_replace(body, pattern, '"$1":"$2"')
