"""Orchestration, maintenance and audit jobs that span the raw, series and forecast stores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import DEFAULT_MAINTENANCE, Upkeep
from gustline.functions.time import END, Time, epoch_seconds, utc_date
from gustline.operators.origins import latest_origin
from gustline.operators.quality import require_no_violations
from gustline.plans.answers import query_forecast_range
from gustline.plans.forecasting import predict_from_store
from gustline.plans.ingest import upsert_raw_store
from gustline.plans.series import upsert_series_store
from gustline.plans.service import DEFAULT_SERVICE, WRITE_LOGS, ServiceConfig
from gustline.runtime import (
    aggregate,
    create_empty_df,
    run_concurrently,
    create_local_df,
    union_all,
    with_retries,
)
from gustline.sources.files import Folder
from gustline.sources.store_audit import FOLDER_REPORT_SCHEMA, build_folder_report
from gustline.sources.stores import Store
from gustline.sources.tables import read_table, columns_ddl
from gustline.sources.workspace import Workspace

__all__ = [
    "chain_jobs_over_stores",
    "preview_maintenance",
    "maintain_stores",
    "audit_stores",
]


def initialize_stores(
    workspace: Workspace, data_dir: str, config: ServiceConfig
) -> dict[str, Store]:
    """Return the three stores by name, bootstrapping each from its write log in ``data_dir`` if not already done."""
    spark = workspace.spark
    stores = {name: config.store(workspace, name) for name in WRITE_LOGS}
    logs = [read_table(spark, data_dir, table) for table in WRITE_LOGS.values()]
    run_concurrently(
        spark,
        *[partial(store.take_over, log) for store, log in zip(stores.values(), logs)],
    )
    return stores


def chain_jobs_over_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Return forecasts before and after ingesting pending messages, using jobs that share only the three stores.

    Query 1 runs after the latest due cycle. Query 2 runs after ingestion, a rerun of that cycle's forecast on the
    repaired series, and a cycle at the time of the last message. Both cover the range from the first look-back
    to the last horizon. Completed steps are checkpointed, so a restart resumes at the next step.
    """
    workspace = Workspace(spark, out_dir)
    record = config.record
    targets_ddl = columns_ddl(record.targets)
    schema = f"query_no int, turb_id string, ts timestamp, issued_at timestamp, model_id bigint, {targets_ddl}"
    arrival_times = read_table(spark, data_dir, "reading_messages").selectExpr(
        "received_at AS target_at"
    )
    due_origins, last_origin, stores = run_concurrently(
        spark,
        lambda: config.origins(spark, data_dir),
        lambda: latest_origin(arrival_times, record.slot_seconds),
        lambda: initialize_stores(workspace, data_dir, config),
    )
    if not due_origins or last_origin is None:
        return create_empty_df(spark, schema)
    store_dirs = {f"{name}_dir": store.path for name, store in stores.items()}
    shared_config = replace(
        config, graph_dir=config.graph_dir or workspace.path("graphs"), **store_dirs
    )
    start = config.look_back_span(due_origins)[0]
    stop = last_origin + config.windows.outputs * record.slot_seconds

    def make_step(job: Callable, **kwargs) -> Callable[[str], None]:
        return lambda step: job(
            spark, data_dir, workspace.path(step), config=shared_config, **kwargs
        )

    def run_query(query_no: int, step: str) -> None:
        if start < stop:
            forecasts = query_forecast_range(
                spark,
                data_dir,
                start=start,
                stop=stop,
                provenance=True,
                config=shared_config,
            )
            workspace.save(
                step,
                forecasts.selectExpr(f"{query_no} AS query_no", "* EXCEPT (time_text)"),
            )

    steps = {
        "preprocess_due": make_step(upsert_series_store, target=due_origins[0]),
        "predict_due": make_step(predict_from_store, target=due_origins[0]),
        "query_1": partial(run_query, 1),
        "ingest": make_step(upsert_raw_store),
        "preprocess_last": make_step(upsert_series_store, target=last_origin),
        "predict_due_again": make_step(predict_from_store, target=due_origins[0]),
        "predict_last": make_step(predict_from_store, target=last_origin),
        "query_2": partial(run_query, 2),
    }
    finished_steps = Folder(spark, workspace.path("finished_steps"))
    for step, run_step in steps.items():
        if not finished_steps.has(step):
            run_step(step)
            finished_steps.publish(step, "")
    return union_all(workspace.load(f"query_{query_no}", schema) for query_no in (1, 2))


def preview_maintenance(
    spark: SparkSession,
    data_dir: str,
    *,
    hold_at: Time | None = None,
    upkeep: Upkeep = DEFAULT_MAINTENANCE,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Report what maintenance would remove per store and date, and which stream's retention hold limits it.

    ``versions`` counts stored row versions, ``current_rows`` the rows they resolve to, and ``removable`` the versions
    that would be deleted. Versions that arrived after ``held_at`` are ``held`` for the stream ``held_by``. Pass
    ``hold_at`` to simulate a single hold at that time instead of the actual holds, which shows the retention cost of
    a given lateness. This is a dry run: nothing is written.
    """
    workspace = Workspace(spark)

    def preview_store(name: str) -> DataFrame:
        store = config.store(workspace, name)
        holds = (
            store.contents().live_holds(upkeep.lease_seconds)
            if hold_at is None
            else {None: epoch_seconds(hold_at)}
        )
        slowest_reader = min(holds, key=holds.get, default=None)
        return store.preview(
            config.read(spark, data_dir, name), holds.get(slowest_reader, END)
        ).select(
            F.lit(name).alias("store"),
            "*",
            F.lit(slowest_reader).cast("string").alias("held_by"),
            F.timestamp_seconds(F.lit(holds.get(slowest_reader)).cast("bigint")).alias(
                "held_at"
            ),
        )

    return union_all(map(preview_store, WRITE_LOGS))


def maintain_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    release: Sequence[str] = (),
    upkeep: Upkeep = DEFAULT_MAINTENANCE,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """Compact the three stores without changing query results, and return statistics per store and date.

    Superseded versions are dropped unless a stream still holds them, and only dates with writes since the last
    maintenance run are rewritten. ``rows_before`` is the row count of the store's write log. Replaced folders expire
    after the grace period, or immediately if this job created the store. Legacy folders are listed in the
    ``retired_folders`` table instead of being deleted. Holds of the streams named in ``release`` are released first;
    those streams must not run again.
    """
    workspace = Workspace(spark, out_dir)
    existing_stores = {
        name for name in WRITE_LOGS if config.store(workspace, name).contents().segments
    }
    stores = initialize_stores(workspace, data_dir, config)
    for store in stores.values():
        store.release(release)
    policies = [
        upkeep if name in existing_stores else replace(upkeep, grace_seconds=0)
        for name in stores
    ]
    tasks = [
        partial(store.tidy, policy) for store, policy in zip(stores.values(), policies)
    ]
    retired = run_concurrently(
        spark, *[partial(with_retries, "maintenance", task) for task in tasks]
    )
    if rows := [
        {"store": name, "folder": folder}
        for name, folders in zip(stores, retired)
        for folder in folders
    ]:
        workspace.append(
            "retired_folders",
            create_local_df(spark, rows, "store string, folder string"),
        )

    def summarize_store(name: str, value_columns: tuple[str, ...]) -> DataFrame:
        group_keys = [f"'{name}' AS store", f"{utc_date('ts')} AS store_date"]
        stats_after = aggregate(
            stores[name].log(),
            group_keys,
            "count(*) AS rows_after",
            "count(DISTINCT turb_id) AS turbines",
            f"{' + '.join(f'count({column})' for column in value_columns)} AS value_count",
            f"{' + '.join(f'coalesce(sum(abs({column})), 0D)' for column in value_columns)} AS abs_sum",
        )
        stats_before = aggregate(
            read_table(spark, data_dir, WRITE_LOGS[name]),
            group_keys,
            "count(*) AS rows_before",
        )
        return stats_before.join(stats_after, ["store", "store_date"], "full").fillna(0)

    return union_all(
        map(
            summarize_store,
            stores,
            [("val",), config.record.measures, config.record.targets],
        )
    )


def audit_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    upkeep: Upkeep = DEFAULT_MAINTENANCE,
    config: ServiceConfig = DEFAULT_SERVICE,
) -> DataFrame:
    """List every folder in the shared stores with its size, its state, and whether it is safe to delete.

    ``removable`` marks legacy folders that have expired or contain uncommitted writes. See ``build_folder_report`` for
    the states. With ``strict``, the job fails if a live folder is missing its files. The audit is read-only, and a
    store without a folder produces no rows.
    """
    stores = {
        name: store for name in WRITE_LOGS if (store := config.shared(spark, name))
    }
    reports = [
        build_folder_report(stores[name], upkeep.lease_seconds).withColumn(
            "store", F.lit(name)
        )
        for name in stores
    ]
    report = union_all(
        [create_empty_df(spark, f"store string, {FOLDER_REPORT_SCHEMA}"), *reports]
    )
    if strict:
        require_no_violations(
            report.where("state = 'missing'").select("folder"),
            "live folders have lost their files",
        )
    return report
