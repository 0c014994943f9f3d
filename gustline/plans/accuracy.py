"""Jobs that evaluate served forecasts against the power measured later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.functions.numbers import ranking_key
from gustline.operators.forecasts import (
    get_current_forecasts,
    sum_errors_by_turbine,
    compute_farm_error_metrics,
    compute_revision_stats,
    get_served_forecasts,
    with_errors,
)
from gustline.operators.points import READING_KEY, compute_measured_power
from gustline.operators.sites import get_farm_sizes, get_sited_turbines
from gustline.runtime import aggregate
from gustline.sources.tables import read_table

__all__ = [
    "farm_power_outlook",
    "forecast_revisions",
    "forecast_error_by_step",
    "worst_forecast_turbines",
    "approx_forecast_error_bands",
]

#: Accuracy for ``percentile_approx``. The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the forecast log, the raw points, and the turbine-to-farm mapping for sited turbines."""
    farms = get_sited_turbines(read_table(spark, data_dir, "turbine_sites")).select(
        "turb_id", "farm_id"
    )
    return (
        read_table(spark, data_dir, "forecast_log"),
        read_table(spark, data_dir, "raw_points"),
        farms,
    )


def farm_power_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the turbine forecasts and the matching measured power per farm and timestamp."""
    log, points, farms = _inputs(spark, data_dir)
    totals = aggregate(
        get_current_forecasts(log)
        .join(compute_measured_power(points), list(READING_KEY), "left")
        .join(farms, "turb_id"),
        ["farm_id", "ts"],
        "count(*) AS forecast_turbines",
        "sum(patv) AS forecast_kw",
        "count(measured) AS measured_turbines",
        "sum(measured) AS measured_kw",
    )
    totals_with_sizes = totals.join(get_farm_sizes(farms), "farm_id")
    return totals_with_sizes.selectExpr(
        *totals.columns, "forecast_turbines = turbines AS complete"
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how later runs revised the forecast for each turbine and timestamp."""
    return compute_revision_stats(read_table(spark, data_dir, "forecast_log"))


def forecast_error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, mean absolute error and mean squared error across all runs, per farm and lead time."""
    log, points, farms = _inputs(spark, data_dir)
    return compute_farm_error_metrics(
        sum_errors_by_turbine(with_errors(get_served_forecasts(log), points), "step"),
        farms,
        "step",
    )


def worst_forecast_turbines(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Return the ``top`` turbines per farm whose current forecasts have the highest RMSE."""
    log, points, farms = _inputs(spark, data_dir)
    errors = with_errors(get_current_forecasts(log), points)
    turbine_metrics = aggregate(
        errors, ["turb_id"], "count(*) AS pairs", "sqrt(avg(error * error)) AS rmse"
    )
    rank_expr = f"row_number() OVER (PARTITION BY farm_id ORDER BY {ranking_key('rmse')} DESC, turb_id) AS place"
    ranked = turbine_metrics.join(farms, "turb_id").selectExpr(
        "farm_id", rank_expr, "turb_id", "pairs", "rmse"
    )
    return ranked.where(f"place <= {top}")


def approx_forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of fleet-wide forecast errors at each lead time."""
    log, points, _ = _inputs(spark, data_dir)
    bands = aggregate(
        with_errors(get_served_forecasts(log), points),
        ["step"],
        "count(*) AS pairs",
        f"percentile_approx(error, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY}) AS q",
    )
    return bands.selectExpr(
        "step", "pairs", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
    )
