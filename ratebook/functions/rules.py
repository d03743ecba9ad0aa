"""Row-level constraints, which Parquet tables cannot enforce by themselves."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class ValidationRule(NamedTuple):
    """A column constraint. `broken_sql` is a predicate that is true on violation and never null."""

    column: str
    problem: str
    broken_sql: str


def passes_all_rules(rules: Sequence[ValidationRule]) -> Column:
    """Check whether a row satisfies every rule."""
    return expr(" AND ".join(f"NOT ({rule.broken_sql})" for rule in rules))


def problems(rules: Sequence[ValidationRule]) -> Column:
    """Return an array with a `(column_name, problem)` struct for each rule a row violates."""
    violation_exprs = (
        f"if({rule.broken_sql}, "
        f"struct('{rule.column}' AS column_name, '{rule.problem}' AS problem), NULL)"
        for rule in rules
    )
    return expr(f"array_compact(array({', '.join(violation_exprs)}))")
