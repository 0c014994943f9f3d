"""Jobs that validate, export and look up model checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators.as_of import join_model_as_of
from gustline.operators.quality import require_no_violations
from gustline.runtime import aggregate, run_concurrently
from gustline.sources.checkpoints import CheckpointTable, from_parameters, to_parameters
from gustline.sources.tables import read_table
from gustline.sources.workspace import Workspace

__all__ = ["check_model_shapes", "export_model_params", "model_as_of"]


def check_model_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each checkpoint's tensor shapes against the input, hidden and output dimensions."""
    return CheckpointTable.read(spark, data_dir).shape_report()


def export_model_params(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export valid checkpoints to a table with one row per scalar parameter, and verify the round trip."""
    checkpoints = CheckpointTable.read(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    parameters, _ = run_concurrently(
        spark,
        lambda: workspace.save("model_parameters", to_parameters(checkpoints.sound)),
        lambda: workspace.save("unsound_checkpoints", checkpoints.faults()),
    )
    original = checkpoints.sound.selectExpr("model_id", "struct(*) AS original")
    restored = from_parameters(parameters).selectExpr(
        "model_id", "struct(*) AS restored"
    )
    mismatched = original.join(restored, "model_id", "left").where(
        "NOT original <=> restored"
    )
    require_no_violations(
        mismatched.select("model_id"),
        "models differ once restored from the parameter table",
    )
    return parameters


def model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each turbine's logged forecast runs to the checkpoint that was active at issue time."""
    runs = aggregate(
        read_table(spark, data_dir, "forecast_log"),
        ["turb_id", "issued_at"],
        "count(*) AS logged_rows",
    )
    return join_model_as_of(
        runs, "issued_at", CheckpointTable.read(spark, data_dir).sound
    )
