"""File exports for consumers outside Spark.

An export is published to the `current` folder of its output path, where any file reader can find
it. The next export is staged alongside and renamed once complete. The previous export is deleted if
this run wrote it; one from another run is kept under a name prefixed with `_previous`.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from ratebook.functions.times import epoch_micros
from ratebook.operators.dashboard import build_panels
from ratebook.schemas import CATALOG_CURRENCIES
from ratebook.sources.folders import Folder, generate_run_scoped_name

CURRENT = "current"


class FileFormat(NamedTuple):
    """A Spark file format with the options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, object] = {}
    read_options: Mapping[str, object] = {}


_SHEET_NAME_COLUMNS = [
    "service_name",
    "product_name",
    "sku_name",
    "arm_region_name",
    "unit_of_measure",
]

# RFC 4180 without trimming. Null is an empty field and an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable (one task reads each), so keep them small.
    write_options={**_CSV_DIALECT, "maxRecordsPerFile": 1_000_000},
    # Spark also reads empty strings as null unless `nullValue` is a sentinel that matches no field.
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
)
JSON = FileFormat("json", read_options={"mode": "FAILFAST"})


def price_sheet(
    prices: DataFrame, currencies: Sequence[str] = CATALOG_CURRENCIES
) -> DataFrame:
    """Pivot to a row per meter with latest names and current price per currency, in one shuffle."""
    newest_first = struct(-epoch_micros("effective_start_date"), "currency_code")
    start_date = col("effective_start_date")
    currency_code = col("currency_code")
    price_cols = {
        f"price_{currency.lower()}": max_by(
            "retail_price", when(currency_code == currency, start_date)
        )
        for currency in currencies
    }
    return (
        prices.groupBy("meter_id")
        .agg(
            min_by(struct(*_SHEET_NAME_COLUMNS), newest_first).alias("names"),
            *(price.alias(name) for name, price in price_cols.items()),
        )
        .select("meter_id", "names.*", *price_cols)
    )


def export_price_sheet(
    prices: DataFrame, path: str, currencies: Sequence[str] = CATALOG_CURRENCIES
) -> DataFrame:
    """Publish the `price_sheet` as CSV and read it back."""
    return _publish(price_sheet(prices, currencies), path, CSV)


def refresh_dashboard(prices: DataFrame, path: str) -> DataFrame:
    """Publish the panels as JSON, partitioned by currency and panel, and read them back."""
    return _publish(build_panels(prices), path, JSON, "currency_code", "panel")


def _publish(
    df: DataFrame, path: str, file_format: FileFormat, *partition_cols: str
) -> DataFrame:
    output_dir = Folder(df.sparkSession, path)
    staging_name = generate_run_scoped_name("_export")
    if output_dir.exists(CURRENT) and not output_dir.matching(f"{CURRENT}/_export-*"):
        raise FileExistsError(f"{path}/{CURRENT} is not an earlier export")
    df.write.partitionBy(list(partition_cols)).save(
        f"{path}/{staging_name}", file_format.name, **file_format.write_options
    )
    output_dir.create_text(f"{staging_name}/{staging_name}", "")
    if output_dir.exists(CURRENT) and not output_dir.remove_if_own(CURRENT):
        output_dir.rename(CURRENT, f"_previous-{uuid4().hex}")
    output_dir.rename(staging_name, CURRENT)
    exported_df = df.sparkSession.read.load(
        f"{path}/{CURRENT}",
        file_format.name,
        df.schema.toNullable(),
        **file_format.read_options,
    )
    # Spark reads an empty-string partition value back as null.
    restored_cols = {name: coalesce(name, lit("")) for name in partition_cols}
    return exported_df.withColumns(restored_cols).select(df.columns)
