"""JSON Lines exports for clients and other deployments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.functions.time import utc_date
from gustline.sources.workspace import Workspace


def export_records(
    workspace: Workspace,
    name: str,
    df: DataFrame,
    columns: Sequence[str],
    *,
    by_date: bool = False,
) -> None:
    """Export ``columns`` as one JSON record per row, renaming ``time_text`` to ``timestamp``."""
    partition_cols = ["date"] if by_date else []
    export_df = df.selectExpr(
        *columns, *[f"{utc_date('ts')} AS {column}" for column in partition_cols]
    )
    workspace.write(
        name,
        export_df.withColumnRenamed("time_text", "timestamp")
        .write.format("json")
        .partitionBy(*partition_cols),
    )


def export_bodies(workspace: Workspace, name: str, df: DataFrame) -> None:
    """Export each row's ``body`` as a line of text, partitioned by the UTC date of ``ts``."""
    workspace.write(
        name,
        df.selectExpr("body", f"{utc_date('ts')} AS date")
        .write.format("text")
        .partitionBy("date"),
    )
