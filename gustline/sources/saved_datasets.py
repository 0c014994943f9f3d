"""Incrementally persist prepared datasets in a workspace so downstream jobs can run without the source data.

A *refresh* compares the fingerprints of each dataset's input and each farm's turbine locations with the *catalog*. It
writes the series of changed datasets, and the sites and edges of changed farms, as a new *build*. It then commits a
new catalog version that maps each dataset to its builds. Because the catalog is written last, readers never see
partial output from an interrupted refresh, or stale copies of datasets that have since been rejected or removed.
Series are stored as strips, so loading them only requires a scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import EDGE_THRESHOLD, TURBINE, RecordType
from gustline.functions.versions import fingerprint
from gustline.operators.datasets import Datasets, build_history_datasets, strip_schema
from gustline.operators.graph import FarmGraph, SavedGraph
from gustline.operators.history import DATASET_KEY, SLOTS_PER_DAY, get_invalid_lines
from gustline.operators.quality import DataQualityError, require_no_violations
from gustline.operators.sites import get_sited_turbines, get_invalid_sites
from gustline.runtime import aggregate, create_empty_df, run_concurrently
from gustline.sources.tables import SCHEMAS
from gustline.sources.workspace import Workspace, materialize

_SUMMARY_SCHEMA = (
    "farm_id bigint, file_no int, turbines bigint, positions bigint, refusal string"
)
_CATALOG_SCHEMA = (
    f"{_SUMMARY_SCHEMA}, outcome string, input_print string, sites_print string, build string, graph_build string, "
    "features array<string>, columns array<string>, feature_width int, targets array<string>, target_width int, "
    "threshold double"
)
_SITES_SCHEMA = f"{SCHEMAS['turbine_sites']}, sigma double"
_EDGES_SCHEMA = "farm_id bigint, src string, dst string, dist double, weight double"

#: Callback that prepares the datasets listed in its first argument, using their farms' sited turbines in the second.
type Preparation = Callable[[DataFrame, DataFrame], Datasets]


class SavedDatasets:
    """Manages a workspace's ``series``, ``sites``, ``edges`` and ``catalog`` tables."""

    def __init__(
        self,
        workspace: Workspace,
        record: RecordType = TURBINE,
        threshold: float = EDGE_THRESHOLD,
    ):
        self.workspace = workspace
        self.record = record
        self.threshold = threshold

    @classmethod
    def open(cls, workspace: Workspace, *, required: bool = True) -> SavedDatasets:
        """Open a workspace's datasets using the features and edge threshold recorded in its catalog."""
        if required and not workspace.versions("catalog"):
            raise DataQualityError(f"no datasets were prepared in {workspace.folder}")
        if (entry := cls(workspace).catalog().first()) is None:
            return cls(workspace)
        targets = tuple(
            entry.columns[entry.features.index(title)] for title in entry.targets
        )
        record = RecordType(
            "saved", tuple(entry.columns), targets, titles=tuple(entry.features)
        )
        return cls(workspace, record, entry.threshold)

    def catalog(self) -> DataFrame:
        """Return one row per dataset in the latest refresh, including its ``outcome``."""
        spark = self.workspace.spark
        versions = self.workspace.versions("catalog")
        return (
            spark.read.schema(_CATALOG_SCHEMA).parquet(versions[-1])
            if versions
            else create_empty_df(spark, _CATALOG_SCHEMA)
        )

    def metadata(self) -> DataFrame:
        """Return one row per saved dataset with its sizes, feature order, and feature and target widths."""
        return self.catalog().where("refusal IS NULL").drop("outcome")

    def _current(self, name: str, schema: str, *keys: str) -> DataFrame:
        """Load the rows that match the catalog on ``keys``. The last key is the build, used for partition pruning."""
        active_keys = self.metadata().select(*keys)
        df = self.workspace.load(name, f"{schema}, {keys[-1]} string")
        build_ids = [
            build_id
            for (build_id,) in active_keys.select(keys[-1]).distinct().collect()
        ]
        return (
            df.where(F.col(keys[-1]).isin(build_ids))
            .join(active_keys, list(keys), "left_semi")
            .drop(keys[-1])
        )

    def sites(self) -> DataFrame:
        """Return the turbines of farms that have a saved dataset, with each farm's ``sigma``."""
        return self._current("sites", _SITES_SCHEMA, "farm_id", "graph_build")

    def _links(self) -> DataFrame:
        return self._current("edges", _EDGES_SCHEMA, "farm_id", "graph_build")

    def edges(self) -> DataFrame:
        """Return the edges with non-zero weight for each saved dataset."""
        return (
            self._links()
            .join(self.metadata(), "farm_id")
            .select(*DATASET_KEY, "src", "dst", "dist", "weight")
        )

    def graph(self, threshold: float | None = None) -> SavedGraph:
        """Return the saved graphs, recomputing links from the saved sigma if ``threshold`` is below the saved one."""
        threshold = self.threshold if threshold is None else threshold
        return SavedGraph(
            self.sites(),
            threshold,
            saved_links=self._links() if threshold >= self.threshold else None,
        )

    def load(self) -> Datasets:
        """Load the saved datasets for sampling, scoring and training."""
        summary = self.metadata().select(
            *DATASET_KEY, "turbines", "positions", "refusal"
        )
        strips, sites, line_counts = run_concurrently(
            self.workspace.spark,
            lambda: self._current(
                "series", strip_schema(self.record), *DATASET_KEY, "build"
            ),
            self.sites,
            aggregate(summary, ["file_no"], "sum(turbines * positions)").collect,
        )
        return Datasets(
            strips, summary, sites.drop("sigma"), self.record, dict(line_counts)
        )

    def times(self) -> DataFrame:
        """Map each dataset's ``pos`` values to ``time``. Only applies to sources with their own time column."""
        times = self.workspace.spark.read.parquet(self.workspace.path("times"))
        strips = self._current(
            "series", strip_schema(self.record), *DATASET_KEY, "build"
        )
        blocks = (
            strips.select(*DATASET_KEY, "first_pos", "slots")
            .distinct()
            .join(self.metadata(), list(DATASET_KEY))
        )
        slots = blocks.selectExpr("*", "posexplode(slots) AS (i, slot)")
        return slots.join(times, ["build", "slot"]).selectExpr(
            *DATASET_KEY, "first_pos + i AS pos", "time"
        )

    @property
    def _settings(self) -> dict[str, object]:
        titles = self.record.title_of
        targets = self.record.targets
        return {
            "features": list(titles.values()),
            "columns": list(titles),
            "feature_width": len(titles),
            "targets": [titles[name] for name in targets],
            "target_width": len(targets),
            "threshold": float(self.threshold),
        }

    def _compare(self, inputs: DataFrame, sited_turbines: DataFrame) -> DataFrame:
        """Add each input's previous catalog entry (``before``), ``unchanged`` flag and any reusable ``graph_build``."""
        catalog = self.catalog()
        mismatch_conditions = [
            F.col(name) != F.lit(value) for name, value in self._settings.items()
        ]
        mismatched_df = catalog.where(
            F.array_contains(F.array(*mismatch_conditions), True)
        )
        require_no_violations(
            mismatched_df,
            "this folder holds datasets that were prepared with other settings",
        )
        farms = aggregate(
            sited_turbines,
            ["farm_id"],
            f"{fingerprint(['turb_id', 'x', 'y'])} AS sites_print",
        )
        graphs = aggregate(
            catalog, ["farm_id", "sites_print"], "max(graph_build) AS graph_build"
        )
        joined_df = inputs.join(
            farms.join(graphs, ["farm_id", "sites_print"], "left"), "farm_id", "left"
        )
        joined_df = joined_df.join(
            catalog.selectExpr(*DATASET_KEY, "struct(*) AS before"),
            list(DATASET_KEY),
            "left",
        )
        unchanged_expr = "before.input_print <=> input_print AND before.sites_print <=> sites_print AS unchanged"
        return materialize(joined_df.selectExpr("*", unchanged_expr))

    def _build(
        self,
        build_id: str,
        stale_df: DataFrame,
        sited_turbines: DataFrame,
        prepare: Preparation,
    ) -> DataFrame:
        """Write the stale datasets and any missing farm graphs, and return the dataset summary."""
        save = self.workspace.save
        spark = self.workspace.spark
        turbines = materialize(sited_turbines.join(stale_df, "farm_id", "left_semi"))

        def write_series() -> DataFrame:
            datasets = prepare(stale_df, turbines)
            tables = {"series": datasets.strips} | (
                {} if datasets.times is None else {"times": datasets.times}
            )
            writes = [
                partial(save, f"{name}/build={build_id}", df)
                for name, df in tables.items()
            ]
            return run_concurrently(
                spark, lambda: materialize(datasets.summary), *writes
            )[0]

        def write_graphs() -> None:
            if (
                missing_graphs := stale_df.where(
                    "graph_build IS NULL AND sites_print IS NOT NULL"
                )
            ).isEmpty():
                return
            nodes = turbines.join(missing_graphs, "farm_id", "left_semi")
            sites = save(
                f"sites/graph_build={build_id}",
                nodes.join(FarmGraph(nodes).sigmas.drop("last_tile"), "farm_id"),
            )
            save(
                f"edges/graph_build={build_id}",
                SavedGraph(sites, self.threshold).links().drop("turbines", "sigma"),
            )

        return run_concurrently(spark, write_series, write_graphs)[0]

    def refresh(
        self, inputs: DataFrame, sited_turbines: DataFrame, prepare: Preparation
    ) -> DataFrame:
        """Sync the saved datasets with ``inputs``, which holds each dataset's fingerprint in ``input_print``.

        Returns each dataset's sizes and ``outcome``: 'new', 'reused', 'rebuilt' or 'refused' (with the reason in
        ``refusal``). A dataset is rebuilt only if its fingerprint or its farm's ``sited_turbines`` have changed.
        """
        comparison_df = self._compare(inputs, sited_turbines)
        build_id = f"b{uuid.uuid4().hex}"
        stale_df = comparison_df.where("NOT unchanged")
        summary = create_empty_df(self.workspace.spark, _SUMMARY_SCHEMA)
        if not self.workspace.versions("catalog") or not stale_df.isEmpty():
            summary = self._build(build_id, stale_df, sited_turbines, prepare)
        refusal_expr = "CASE WHEN unchanged THEN before.refusal WHEN now IS NULL THEN 'no_usable_lines' ELSE now.refusal END"
        outcome_expr = """CASE WHEN refusal IS NOT NULL THEN 'refused'
                          WHEN before IS NULL OR before.refusal IS NOT NULL THEN 'new'
                          WHEN unchanged THEN 'reused' ELSE 'rebuilt' END AS outcome"""
        joined_df = comparison_df.join(
            summary.selectExpr(*DATASET_KEY, "struct(*) AS now"),
            list(DATASET_KEY),
            "left",
        )
        size_cols = ("turbines", "positions")
        entries = joined_df.selectExpr("*", f"{refusal_expr} AS refusal").selectExpr(
            *DATASET_KEY,
            *[
                f"if(refusal IS NULL, if(unchanged, before.{name}, now.{name}), NULL) AS {name}"
                for name in size_cols
            ],
            "refusal",
            outcome_expr,
            "input_print",
            "sites_print",
            f"if(unchanged, before.build, '{build_id}') AS build",
            f"coalesce(graph_build, '{build_id}') AS graph_build",
        )
        catalog = entries.withColumns(
            {name: F.lit(value) for name, value in self._settings.items()}
        )
        return self.workspace.add_version("catalog", catalog).select(
            *DATASET_KEY, "outcome", "refusal", *size_cols
        )

    def refresh_history(self, history: DataFrame, sites: DataFrame) -> DataFrame:
        """Run ``refresh`` on unvalidated history lines, and report invalid lines, sites and datasets."""
        workspace = self.workspace
        hash_cols = ["line_id", "turb_id", "day_no", "tmstamp", *self.record.measures]
        first_slot_expr = f"bigint(min(day_no)) * {SLOTS_PER_DAY} AS first_slot"
        inputs = aggregate(
            history,
            DATASET_KEY,
            f"{fingerprint(hash_cols)} AS input_print",
            first_slot_expr,
        )

        def prepare(stale_df: DataFrame, sited_turbines: DataFrame) -> Datasets:
            datasets = build_history_datasets(
                history.join(stale_df, list(DATASET_KEY), "left_semi"),
                sited_turbines,
                self.record,
            )
            strips = datasets.strips.join(
                stale_df.select(*DATASET_KEY, "first_slot"), list(DATASET_KEY)
            )
            rebased_slots = F.expr("transform(slots, slot -> slot - first_slot)")
            return replace(
                datasets,
                strips=strips.withColumn("slots", rebased_slots).drop("first_slot"),
            )

        outcomes, *_ = run_concurrently(
            workspace.spark,
            lambda: self.refresh(inputs, get_sited_turbines(sites), prepare),
            lambda: workspace.save("invalid_lines", get_invalid_lines(history)),
            lambda: workspace.save("unusable_sites", get_invalid_sites(sites)),
        )
        rejected_df = outcomes.where("refusal IS NOT NULL").selectExpr(
            *DATASET_KEY, "refusal AS reason"
        )
        workspace.save("refused_datasets", rejected_df)
        return outcomes

    def save(self, datasets: Datasets) -> DataFrame:
        """Run ``refresh`` on already prepared datasets, writing only those whose series or times changed."""
        strips = materialize(datasets.strips)
        times_hash = (
            ""
            if datasets.times is None
            else datasets.times.selectExpr(fingerprint(["slot", "time"])).first()[0]
        )
        contents = datasets.summary.select(*DATASET_KEY).join(
            strips, list(DATASET_KEY), "left"
        )
        inputs = aggregate(
            contents,
            DATASET_KEY,
            f"concat({fingerprint(strips.columns)}, '/{times_hash}') AS input_print",
        )

        def prepare(stale_df: DataFrame, sited_turbines: DataFrame) -> Datasets:
            return replace(
                datasets, strips=strips.join(stale_df, list(DATASET_KEY), "left_semi")
            )

        return self.refresh(inputs, datasets.sited, prepare)
