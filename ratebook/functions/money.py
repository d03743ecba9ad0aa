"""Price arithmetic that preserves all ten decimal places.

Prices use Spark's maximum decimal precision of 38, so Spark reduces the scale of `+`, `-` and `*`
results by rounding. These helpers avoid that wherever a comparison depends on the last digit.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def is_paid(price_col: str = "retail_price") -> Column:
    """Check whether a price is positive. Zero, negative and null prices do not count as paid."""
    return expr(f"{price_col} > 0")


def mean_price(total: str, count: str) -> Column:
    """Divide an exact sum by its count, so that the mean does not depend on row order."""
    return expr(f"CAST({total} AS DOUBLE) / {count}")


def exact_mean_sort_key(total: str, count: str) -> Column:
    """Return a sort key for a positive `total / count` that ties only on exactly equal means.

    The key is a struct of the mean at ten decimal places and the rounding remainder.
    """
    remainder = (
        f"CAST({total} % ({count} * 0.0000000001) * 10000000000 AS BIGINT) / {count}"
    )
    return expr(
        f"struct({total} / {count} AS mean, ({remainder} + 0.5) % 1 AS left_over)"
    )


def weighted_sum(*terms: tuple[int, str]) -> Column:
    """Sum `weight * price` over a few terms with weights below 1,000, returning a double.

    The sum uses decimal arithmetic, so its sign is exact. Prices of 1e22 or more leave no
    precision headroom and fall back to six decimal places.
    """

    def build_sum_sql(price_template: str) -> str:
        products = (
            f"{weight} * {price_template.format(price)}" for weight, price in terms
        )
        return f"CAST({' + '.join(products)} AS DOUBLE)"

    return expr(
        f"coalesce({build_sum_sql('try_cast({} AS DECIMAL(32, 10))')}, {build_sum_sql('{}')})"
    )


def change_ratio(old: str, new: str) -> Column:
    """Return the relative change from `old` to `new`, or null unless `old` is positive."""
    return when(
        is_paid(old), weighted_sum((1, new), (-1, old)) / expr(f"double({old})")
    )
