"""Time series gap filling with window functions.

``keys`` must identify a series of bounded length, such as a single turbine's look-back window or day,
because each window partition is processed by one task. For unbounded series, see ``operators.datasets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _window_spec(keys: Sequence[str], order_by: str) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"


def _last_non_null(expr: str, window: str) -> str:
    return f"last({expr}) IGNORE NULLS OVER ({window} ROWS UNBOUNDED PRECEDING)"


def _next_non_null(expr: str, window: str) -> str:
    # lead() is linear in the series length, whereas first() over the following rows is quadratic.
    return f"lead({expr}) IGNORE NULLS OVER ({window})"


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: str, measures: Sequence[str]
) -> DataFrame:
    """Fill nulls with the previous non-null value in the series."""
    return df.withColumns(
        {m: F.expr(_last_non_null(m, _window_spec(keys, order_by))) for m in measures}
    )


def backward_fill(
    df: DataFrame, keys: Sequence[str], order_by: str, measures: Sequence[str]
) -> DataFrame:
    """Fill nulls with the next non-null value in the series."""
    return forward_fill(df, keys, f"{order_by} DESC", measures)


def zero_fill(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.fillna(0.0, subset=list(measures))


def _explode_to_grid(
    df: DataFrame, keys: Sequence[str], num_slots: int, columns: Sequence[str]
) -> DataFrame:
    """Repeat each row for every ``pos`` from its slot up to the next row's. The first row starts at position 0.

    Generating missing rows from adjacent rows avoids a join against a grid table.
    """
    window = _window_spec(keys, "slot")
    ranges = df.selectExpr(
        *keys,
        *columns,
        f"if(row_number() OVER ({window}) = 1, 0, slot) AS first_pos",
        f"least(lead(slot) OVER ({window}), {num_slots}) - 1 AS last_pos",
    )
    return ranges.where("first_pos <= last_pos").selectExpr(
        "*", "explode(sequence(first_pos, last_pos)) AS pos"
    )


def densify(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], num_slots: int
) -> DataFrame:
    """Expand sparse ``slot`` rows to one row per ``pos`` below ``num_slots``. Added rows have null measures."""
    dense = _explode_to_grid(df, keys, num_slots, ["slot", *measures])
    return dense.selectExpr(
        *keys, "pos", *[f"if(pos = slot, {m}, NULL) AS {m}" for m in measures]
    )


def fill_grid(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    num_slots: int,
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Expand sparse ``slot`` rows to one row per ``pos`` below ``num_slots`` and fill all null measures.

    Interior gaps are linearly interpolated, or forward-filled if ``interpolate`` is false.
    Remaining gaps are forward-filled, then backward-filled, then set to 0. A row past the end of the grid can
    anchor an interpolation but is never used for backward filling. An all-null row at slot -1 is a placeholder
    for a series that may have no other rows.
    """
    window = _window_spec(keys, "slot")
    anchor_exprs, fill_exprs = [], []
    for m in measures:
        non_null_slot = f"if({m} IS NULL, NULL, slot)"
        anchor_exprs += [
            f"{_last_non_null(m, window)} AS {m}_left",
            f"{_last_non_null(non_null_slot, window)} AS {m}_left_slot",
            f"{_next_non_null(m, window)} AS {m}_right",
            f"{_next_non_null(non_null_slot, window)} AS {m}_right_slot",
        ]
        fraction = f"((pos - {m}_left_slot) / ({m}_right_slot - {m}_left_slot))"
        interpolated = (
            f"{m}_left + ({m}_right - {m}_left) * {fraction}" if interpolate else "NULL"
        )
        fill_exprs.append(
            f"""CASE WHEN {m}_left_slot >= pos THEN if({m}_left_slot < {num_slots}, {m}_left, 0D)
                     WHEN {m}_left_slot < pos THEN coalesce({interpolated}, {m}_left)
                     ELSE if({m}_right_slot < {num_slots}, {m}_right, 0D) END AS {m}"""
        )
    return _explode_to_grid(df, keys, num_slots, anchor_exprs).selectExpr(
        *keys, "pos", *fill_exprs
    )
