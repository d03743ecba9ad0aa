"""Default parameter values for the predefined queries."""

from datetime import date, datetime

from ratebook.operators.history import QuarterRange

DEFAULT_METER_ID = "7a1c90e4-5b07-4e11-9d3f-62c8b0d4a5ef"
DEFAULT_SKU = "K4 g2"
DEFAULT_SNAPSHOT_ID = "202512"
DEFAULT_LOAD_TIME = datetime(2027, 1, 1, 1, 30)
DEFAULT_QUARTERS = QuarterRange(date(2022, 1, 1), date(2026, 1, 1))
