"""Assertions that raise on data quality violations, used when checks run in strict mode."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 3


class DataQualityError(ValueError):
    """Raised when the input violates an enforced data quality rule."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_columns(
    df: DataFrame, required: Iterable[str], *, and_more: bool = False
) -> None:
    """Raise unless all ``required`` columns exist. With ``and_more``, also require at least one other column."""
    required, present = set(required), set(df.columns)
    if missing := required - present:
        raise DataQualityError(f"missing columns: {sorted(missing)}")
    if and_more and present == required:
        raise DataQualityError(f"there is no feature column besides {sorted(required)}")
