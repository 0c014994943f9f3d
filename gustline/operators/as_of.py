"""A scalable as-of join of rows to the checkpoint that was active at each row's timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gustline.config import DAY
from gustline.functions.time import bucket_index
from gustline.runtime import aggregate, salted_join, union_all


def join_model_as_of(df: DataFrame, time_col: str, catalog_df: DataFrame) -> DataFrame:
    """Add ``model_id`` and ``saved_at`` from the latest checkpoint saved strictly before ``time_col``, or nulls.

    Rows are joined by day to a small candidate set: the checkpoints saved that day and the latest earlier
    one. Only the daily aggregate, with one row per day, goes through a single-partition window.
    """
    day_expr = f"{bucket_index(time_col, DAY)} AS day"
    checkpoints_df = catalog_df.selectExpr(
        f"{bucket_index('saved_at', DAY)} AS day", "struct(saved_at, model_id) AS saved"
    )
    days_df = aggregate(
        union_all([df.selectExpr(day_expr).distinct(), checkpoints_df]),
        ["day"],
        "collect_list(saved) AS saved",
    )
    prior_model_expr = "max(array_max(saved)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    candidates_df = days_df.selectExpr(
        "day", f"concat(saved, array({prior_model_expr})) AS candidates"
    )
    active_model_expr = (
        f"array_max(filter(candidates, c -> c.saved_at < {time_col})) AS in_force"
    )
    joined_df = salted_join(
        df.selectExpr("*", day_expr),
        candidates_df,
        "day",
        salt_by=", ".join(df.columns),
    )
    return joined_df.selectExpr("*", active_model_expr).select(
        *df.columns, "in_force.model_id", "in_force.saved_at"
    )
