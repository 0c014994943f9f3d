"""Schemas and readers for the input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gustline.config import TURBINE


def columns_ddl(names: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


WEIGHTS_SCHEMA = ", ".join(
    f"w{layer} array<array<double>>, b{layer} array<double>" for layer in (1, 2, 3, 4)
)

SCHEMAS = {
    "turbine_sites": "turb_id string, farm_id bigint, x double, y double",
    "reading_messages": "message_id bigint, received_at timestamp, body string",
    "raw_points": (
        "seq bigint, written_at timestamp, measurement string, turb_id string, ts timestamp, "
        "field_name string, val double"
    ),
    "series_log": f"seq bigint, turb_id string, ts timestamp, {columns_ddl(TURBINE.measures)}",
    "forecast_log": "seq bigint, issued_at timestamp, turb_id string, ts timestamp, patv double",
    "forecast_requests": (
        "request_id bigint, received_at timestamp, farm_id bigint, time_start string, time_stop string"
    ),
    "history_rows": (
        "line_id bigint, farm_id bigint, file_no int, turb_id string, day_no int, tmstamp string, "
        + columns_ddl(TURBINE.measures, "string")
    ),
    "model_checkpoints": f"model_id bigint, saved_at timestamp, hidden_dim int, hidden_win int, {WEIGHTS_SCHEMA}",
    "cycle_ticks": "tick_id bigint, target_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table using the schema inferred from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
