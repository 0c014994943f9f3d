"""Jobs that load, validate and prepare historical farm data, and generate samples from it.

Jobs that use prepared history, including backtest and training jobs, accept a ``datasets_dir``: the ``out_dir`` of
``prepare_history_datasets``. If it is set, they read only the data saved there. Otherwise they rebuild the datasets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gustline.config import (
    EDGE_THRESHOLD,
    TRAINING_FILE,
    TURBINE,
    DEFAULT_WINDOWS,
    Training,
    Windows,
)
from gustline.operators.datasets import SERIES_KEY, Datasets, build_history_datasets
from gustline.operators.graph import FarmGraph
from gustline.operators.history import (
    SLOTS_PER_DAY,
    build_cell_report,
    build_coverage_report,
    rebase_slots,
    get_invalid_lines,
    require_history_columns,
    get_valid_lines,
    cast_measures,
)
from gustline.operators.quality import require_no_violations
from gustline.operators.samples import (
    build_daily_matrices,
    assign_epoch_batches,
    build_sliding_windows,
    split_samples,
    get_windows_at,
)
from gustline.operators.sites import get_sited_turbines
from gustline.runtime import run_concurrently
from gustline.sources.csv_files import read_history, write_history
from gustline.sources.saved_datasets import SavedDatasets
from gustline.sources.tables import read_with_inferred_schema, read_table
from gustline.sources.workspace import Workspace

__all__ = [
    "load_history_csv",
    "check_history_series",
    "check_dataset_graphs",
    "refresh_history_datasets",
    "prepare_history_datasets",
    "collect_turbine_series",
    "sliding_samples",
    "window_at_offset",
    "split_samples_random",
    "split_samples_by_time",
    "shuffle_epoch_batches",
]

#: Features that ``sliding_samples`` drops by default: all except wind speed and active power.
MINOR_FEATURES = tuple(
    name for name in TURBINE.measures if name not in ("wspd", "patv")
)


def read_datasets(
    spark: SparkSession,
    data_dir: str,
    *files: int,
    datasets_dir: str | None = None,
    discard: Sequence[str] = (),
) -> Datasets:
    """Return the prepared datasets for the given file numbers (default: all), excluding the ``discard`` features."""
    file_filter = f"file_no IN ({', '.join(map(str, files))})" if files else "true"
    if datasets_dir:
        return (
            SavedDatasets.open(Workspace(spark, datasets_dir))
            .load()
            .where(file_filter)
            .without(discard)
        )
    history = read_table(spark, data_dir, "history_rows").where(file_filter)
    sited = get_sited_turbines(read_table(spark, data_dir, "turbine_sites"))
    return build_history_datasets(history, sited, TURBINE.without(discard))


def read_graph_datasets(
    spark: SparkSession,
    data_dir: str,
    *files: int,
    threshold: float = EDGE_THRESHOLD,
    datasets_dir: str | None = None,
    discard: Sequence[str] = (),
) -> tuple[Datasets, FarmGraph]:
    """Return the model's inputs: the prepared datasets and the farm graphs."""
    if datasets_dir:
        graph = SavedDatasets.open(Workspace(spark, datasets_dir)).graph(threshold)
    else:
        graph = FarmGraph(
            get_sited_turbines(read_table(spark, data_dir, "turbine_sites")), threshold
        )
    load_datasets = partial(
        read_datasets,
        spark,
        data_dir,
        *files,
        datasets_dir=datasets_dir,
        discard=discard,
    )
    return run_concurrently(spark, load_datasets, graph.build)[0], graph


def load_history_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load history CSV files into a typed table with slot numbers, and quarantine invalid lines.

    Reads the farms' files from ``csv_dir``. If it is not set, the stored history is first exported to CSV.
    Disable ``multiline`` to let Spark split large files, provided no field contains a line break.
    """
    workspace = Workspace(spark, out_dir)
    folder = csv_dir or write_history(
        workspace, read_table(spark, data_dir, "history_rows")
    )
    raw_df, record = read_history(spark, folder, multiline=multiline)
    # CSV is slow to parse, so the readers below share one columnar copy.
    history = workspace.save("history_cells", raw_df)
    typed_df = cast_measures(get_valid_lines(history, record), record)
    lines, _ = run_concurrently(
        spark,
        lambda: workspace.save("history_lines", rebase_slots(typed_df, history)),
        lambda: workspace.save("invalid_lines", get_invalid_lines(history)),
    )
    return lines.withColumnsRenamed(record.title_of)


def check_history_series(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Count empty cells, invalid values and turbines with no valid readings, per file and measure.

    With ``strict``, any of these fails the job.
    """
    require_history_columns(read_with_inferred_schema(spark, data_dir, "history_rows"))
    report = build_cell_report(read_table(spark, data_dir, "history_rows"))
    if strict:
        require_no_violations(
            report.where("empty_cells + junk_cells + dead_turbines > 0"),
            "history has unusable cells",
        )
    return report


def check_dataset_graphs(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check that each file has equal-length series for all sited turbines. With ``strict``, violations fail the job."""
    history = read_table(spark, data_dir, "history_rows")
    sited = get_sited_turbines(read_table(spark, data_dir, "turbine_sites"))
    report = build_coverage_report(history, sited, DEFAULT_WINDOWS.span)
    if strict:
        violations = report.where(
            "without_series + without_location + short_series > 0 OR NOT enough_for_sample"
        )
        require_no_violations(violations, "history and locations do not form a graph")
    return report


def refresh_history_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    discard: Sequence[str] = (),
) -> DataFrame:
    """Refresh the saved datasets from the current history and locations, and return the status of each.

    The ``outcome`` column is 'new', 'reused', 'rebuilt' or 'refused', with any rejection reason in ``refusal``.
    """
    saved = SavedDatasets(Workspace(spark, out_dir), TURBINE.without(discard))
    return saved.refresh_history(
        *(
            read_table(spark, data_dir, name)
            for name in ("history_rows", "turbine_sites")
        )
    )


def prepare_history_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    discard: Sequence[str] = (),
) -> DataFrame:
    """Save each history file as a clean dataset with its edges and metadata. Unchanged datasets are reused."""
    saved = SavedDatasets(Workspace(spark, out_dir), TURBINE.without(discard))
    refresh_history_datasets(spark, data_dir, saved.workspace.folder, discard=discard)
    return saved.load().rows()


def collect_turbine_series(
    spark: SparkSession, data_dir: str, *, datasets_dir: str | None = None
) -> DataFrame:
    """Return each turbine's prepared history as time-ordered feature and target matrices, one pair per day."""
    daily_matrices = build_daily_matrices(
        read_datasets(spark, data_dir, datasets_dir=datasets_dir)
    )
    if not datasets_dir:
        daily_matrices = rebase_slots(
            daily_matrices, read_table(spark, data_dir, "history_rows")
        )
    return daily_matrices.selectExpr(
        *SERIES_KEY,
        f"slot div {SLOTS_PER_DAY} AS day_index",
        "first_pos",
        "feat",
        "target",
    )


def sliding_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    discard: Sequence[str] = MINOR_FEATURES,
    windows: Windows = DEFAULT_WINDOWS,
    datasets_dir: str | None = None,
) -> DataFrame:
    """Build sliding-window samples of inputs and labels from the history, excluding the ``discard`` features."""
    return build_sliding_windows(
        read_datasets(spark, data_dir, datasets_dir=datasets_dir).without(discard),
        windows,
    )


def window_at_offset(
    spark: SparkSession,
    data_dir: str,
    *,
    offset: int = 48,
    windows: Windows = DEFAULT_WINDOWS,
    strict: bool = False,
    datasets_dir: str | None = None,
) -> DataFrame:
    """Return each turbine's input and label windows at ``offset``. With ``strict``, fail if any is out of bounds."""
    result = get_windows_at(
        read_datasets(spark, data_dir, datasets_dir=datasets_dir), offset, windows
    )
    if strict:
        require_no_violations(
            result.where("NOT in_bounds").select(*SERIES_KEY),
            f"the window at {offset} runs past the end",
        )
    return result


def split_samples_random(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_pct: int = Training.validation_pct,
    seed: int = 0,
    datasets_dir: str | None = None,
) -> DataFrame:
    """Randomly split each dataset's farm-level samples into training and validation sets of exact sizes."""
    counts = read_datasets(spark, data_dir, datasets_dir=datasets_dir).sample_counts(
        DEFAULT_WINDOWS.span
    )
    return split_samples(counts, validation_pct, seed)


def split_samples_by_time(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_pct: int = Training.validation_pct,
    gap: int = DEFAULT_WINDOWS.outputs - 1,
    datasets_dir: str | None = None,
) -> DataFrame:
    """Hold out each dataset's latest samples for validation. The default ``gap`` prevents label leakage."""
    counts = read_datasets(spark, data_dir, datasets_dir=datasets_dir).sample_counts(
        DEFAULT_WINDOWS.span
    )
    return split_samples(counts, validation_pct, seed=None, gap=gap)


def shuffle_epoch_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = Training.epochs,
    batch_size: int = Training.batch_size,
    seed: int = 0,
    datasets_dir: str | None = None,
) -> DataFrame:
    """Assign each farm's training samples to batches, reshuffled for every epoch."""
    counts = read_datasets(
        spark, data_dir, TRAINING_FILE, datasets_dir=datasets_dir
    ).sample_counts(DEFAULT_WINDOWS.span)
    return assign_epoch_batches(counts, epochs, batch_size, seed).drop("file_no")
