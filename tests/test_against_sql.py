"""Compare every batch job that can be expressed in SQL against its reference query."""

import pytest

from gustline.plans import (
    accuracy,
    accuracy_sql,
    answers,
    answers_sql,
    checkpoints,
    checkpoints_sql,
    graph,
    graph_sql,
    history,
    history_sql,
    operation,
    operation_sql,
    raw_store,
    raw_store_sql,
    series,
    series_sql,
)
from tests.compare import assert_tables_equal, run_sql

REFERENCE_QUERIES = {
    raw_store.compact_raw_store: raw_store_sql.COMPACTED_READINGS,
    raw_store.scan_raw_window: raw_store_sql.RAW_WINDOW,
    raw_store.silent_turbines: raw_store_sql.SILENT_TURBINES,
    raw_store.reporting_gaps: raw_store_sql.REPORTING_GAPS,
    raw_store.raw_write_health: raw_store_sql.WRITE_HEALTH,
    series.preprocess_window: series_sql.LATEST_LOOK_BACK,
    series.upsert_series_store: series_sql.MERGED_SERIES_STORE,
    series.custom_record_series: series_sql.MAST_LOOK_BACK,
    series.backfill_daily_series: series_sql.DAILY_SERIES,
    series.fill_provenance: series_sql.FILL_PROVENANCE,
    series.late_data_repair: series_sql.LATE_REPAIRS,
    series.scan_series_window: series_sql.SERIES_WINDOW,
    series.resample_series_hourly: series_sql.HOURLY_SERIES,
    series.latest_feature_window: series_sql.LATEST_FEATURES,
    graph.check_locations: graph_sql.LOCATION_REPORT,
    graph.build_turbine_graph: graph_sql.EDGE_TABLE,
    graph.graph_components: graph_sql.COMPONENTS,
    graph.neighbour_mean_power: graph_sql.NEIGHBOUR_POWER,
    graph.forecast_input_coverage: graph_sql.INPUT_COVERAGE,
    history.load_history_csv: history_sql.TYPED_LINES,
    history.check_history_series: history_sql.CELL_REPORT,
    history.check_dataset_graphs: history_sql.COVERAGE_REPORT,
    history.prepare_history_datasets: history_sql.PREPARED_SERIES,
    history.collect_turbine_series: history_sql.DAILY_MATRICES,
    history.sliding_samples: history_sql.SLIDING_SAMPLES,
    history.window_at_offset: history_sql.WINDOWS_AT_48,
    history.split_samples_by_time: history_sql.SPLIT_BY_TIME,
    checkpoints.check_model_shapes: checkpoints_sql.SHAPE_REPORT,
    checkpoints.export_model_params: checkpoints_sql.PARAMETERS,
    checkpoints.model_as_of: checkpoints_sql.ACTIVE_MODELS,
    answers.check_forecast_requests: answers_sql.REQUEST_STATUS,
    answers.answer_forecast_requests: answers_sql.ANSWERS,
    answers.query_forecast_range: answers_sql.LATEST_HORIZON,
    answers.export_forecasts_json: answers_sql.EXPORTED_FORECASTS,
    accuracy.farm_power_outlook: accuracy_sql.POWER_OUTLOOK,
    accuracy.forecast_revisions: accuracy_sql.REVISIONS,
    accuracy.forecast_error_by_step: accuracy_sql.ERRORS_BY_STEP,
    accuracy.worst_forecast_turbines: accuracy_sql.WORST_TURBINES,
    operation.preview_maintenance: operation_sql.REMOVABLE_VERSIONS,
}

CORE_JOBS = [
    series.preprocess_window,
    graph.build_turbine_graph,
    history.prepare_history_datasets,
    checkpoints.check_model_shapes,
    answers.answer_forecast_requests,
    operation.preview_maintenance,
]


def _name(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=_name)
def test_job_matches_reference_query(spark, data_dir, job):
    expected = run_sql(data_dir, REFERENCE_QUERIES[job])
    assert expected.num_rows > 0
    assert_tables_equal(job(spark, data_dir), expected)


@pytest.mark.parametrize("job", CORE_JOBS, ids=_name)
def test_core_job_matches_reference_query_on_provided_tables(spark, given_tables, job):
    input_dir = str(given_tables / "sf0.01")
    assert_tables_equal(
        job(spark, input_dir), run_sql(input_dir, REFERENCE_QUERIES[job])
    )
