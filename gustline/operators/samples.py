"""Sliding windows and samples of prepared datasets.

Sample ``s`` spans all turbines of a dataset. Its inputs are the measures at positions ``s`` to
``s + inputs - 1``, and its labels are the targets at the next ``outputs`` positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.config import DEFAULT_WINDOWS, Windows
from gustline.operators.datasets import SERIES_KEY, Datasets
from gustline.operators.history import DATASET_KEY, SLOTS_PER_DAY
from gustline.operators.strips import labels, matrix_sql
from gustline.runtime import aggregate, spread

#: Maximum number of samples generated from one chunk (a single row) of a turbine's series.
SAMPLES_PER_RUN = 512

#: Average number of samples ranked within one bin of a random permutation.
SAMPLES_PER_BIN = 4_096


def build_sample_chunks(
    datasets: Datasets, span: int, chunk_size: int | str
) -> DataFrame:
    """Slice the segments into overlapping chunks, so each chunk of consecutive samples has all the data it needs.

    A chunk starts at ``first_sample`` and has ``samples`` samples, at most ``chunk_size`` (a number, or SQL
    over ``turbines`` and ``positions``). ``first_pos`` becomes relative to the chunk's start. Adjacent chunks
    overlap by ``span - 1`` positions, so a value is copied a few times rather than once per sample that covers it.
    """
    measures = datasets.record.measures
    segments = datasets.strips.where(f"positions >= {span}").selectExpr(
        "*",
        f"bigint({chunk_size}) AS run_length",
        "first_pos + size(slots) AS stop_pos",
    )
    first_chunk = f"greatest(first_pos - {span} + 1, 0) div run_length"
    last_chunk = f"least(stop_pos - 1, positions - {span}) div run_length"
    chunk_segments = segments.selectExpr(
        "*", f"explode(sequence({first_chunk}, {last_chunk})) AS run"
    ).selectExpr(
        "*",
        "run * run_length AS first_sample",
        f"least(run_length, positions - {span} + 1 - first_sample) AS samples",
        "greatest(first_pos, first_sample) AS low",
        f"least(stop_pos, first_sample + samples + {span} - 1) AS high",
    )
    return chunk_segments.selectExpr(
        *SERIES_KEY,
        "positions",
        "first_sample",
        "samples",
        "low - first_sample AS first_pos",
        *[
            f"slice({m}, int(low - first_pos) + 1, int(high - low)) AS {m}"
            for m in measures
        ],
    )


def _concat_segments(
    segments: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Concatenate each group's segments in position order. Assumes only a few segments per group."""
    grouped = aggregate(
        segments,
        keys,
        f"sort_array(collect_list(struct(first_pos, {', '.join(measures)}))) AS pieces",
    )
    arrays = [f"flatten(pieces.{m}) AS {m}" for m in measures]
    return grouped.selectExpr(*keys, "pieces[0].first_pos AS first_pos", *arrays)


def build_turbine_chunks(
    datasets: Datasets, span: int, chunk_size: int = SAMPLES_PER_RUN
) -> DataFrame:
    """Build one row per turbine and chunk of samples, holding all the positions those samples cover."""
    keys = [*SERIES_KEY, "first_sample", "samples"]
    return _concat_segments(
        spread(build_sample_chunks(datasets, span, chunk_size), *keys),
        keys,
        datasets.record.measures,
    )


def build_sliding_windows(
    datasets: Datasets,
    windows: Windows = DEFAULT_WINDOWS,
    chunk_size: int = SAMPLES_PER_RUN,
) -> DataFrame:
    """Build one row per sample and turbine, with the input matrix ``feat`` and the labels ``target``."""
    record = datasets.record
    chunks = build_turbine_chunks(datasets, windows.span, chunk_size).selectExpr(
        *SERIES_KEY,
        "first_sample",
        "samples",
        f"{matrix_sql(record.measures)} AS feat",
        f"{labels(record)} AS target",
    )
    return chunks.selectExpr(
        "*", "explode(sequence(0, int(samples) - 1)) AS i"
    ).selectExpr(
        *DATASET_KEY,
        "first_sample + i AS sample_id",
        "turb_id",
        f"slice(feat, i + 1, {windows.inputs}) AS feat",
        f"slice(target, i + 1 + {windows.inputs}, {windows.outputs}) AS target",
    )


def get_windows_at(
    datasets: Datasets, offset: int, windows: Windows = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each turbine's ``feat`` and ``target`` for the sample at ``offset``. Out-of-bounds windows are null."""
    if offset < 0:
        raise ValueError("the offset cannot be negative")
    record = datasets.record
    stop = offset + windows.span
    segments = datasets.strips.selectExpr(
        "*",
        f"int(least(greatest({offset} - first_pos, 0), size(slots))) AS skipped",
        f"int(greatest(least({stop} - first_pos, size(slots)) - skipped, 0)) AS taken",
    )
    # Always keep a turbine's first segment, so a series that is too short still produces a row.
    window_segments = segments.where("first_pos = 0 OR taken > 0").selectExpr(
        *SERIES_KEY,
        "positions",
        "first_pos",
        *[f"slice({m}, skipped + 1, taken) AS {m}" for m in record.measures],
    )
    feat = f"slice({matrix_sql(record.measures)}, 1, {windows.inputs})"
    return _concat_segments(
        window_segments, [*SERIES_KEY, "positions"], record.measures
    ).selectExpr(
        *SERIES_KEY,
        f"if(positions >= {offset + windows.inputs}, {feat}, NULL) AS feat",
        f"if(positions >= {stop}, slice({labels(record)}, {windows.inputs + 1}, {windows.outputs}), NULL) AS target",
        f"positions >= {stop} AS in_bounds",
    )


def build_daily_matrices(datasets: Datasets) -> DataFrame:
    """Build ``feat`` and ``target`` per turbine and day, with the day's starting ``slot`` and its ``first_pos``."""
    record = datasets.record
    day_starts = (
        f"transform(slots, slot -> slot - pmod(slot, {SLOTS_PER_DAY})) AS midnights"
    )
    split_indices = "filter(sequence(0, size(slots)), i -> NOT get(midnights, i) <=> get(midnights, i - 1)) AS cuts"
    days = (
        datasets.strips.selectExpr("*", day_starts)
        .selectExpr("*", split_indices)
        .selectExpr("*", "posexplode(slice(cuts, 2, size(cuts))) AS (day_no, stop)")
    )
    day_segments = days.selectExpr(
        *SERIES_KEY,
        "midnights[stop - 1] AS slot",
        "first_pos + cuts[day_no] AS first_pos",
        *[
            f"slice({m}, cuts[day_no] + 1, stop - cuts[day_no]) AS {m}"
            for m in record.measures
        ],
    )
    return _concat_segments(
        day_segments, [*SERIES_KEY, "slot"], record.measures
    ).selectExpr(
        *SERIES_KEY,
        "slot",
        "first_pos",
        f"{matrix_sql(record.measures)} AS feat",
        f"{labels(record)} AS target",
    )


def _generate_sample_ids(
    counts: DataFrame, keys: Sequence[str], ids_per_task: int
) -> DataFrame:
    """Generate one row per ``sample_id`` below ``samples``, distributing large datasets across tasks."""
    id_ranges = counts.selectExpr(
        *keys, "samples", f"explode(sequence(0L, samples - 1, {ids_per_task}L)) AS low"
    )
    explode_ids = (
        f"explode(sequence(low, least(low + {ids_per_task}, samples) - 1)) AS sample_id"
    )
    return spread(id_ranges, *keys, "low").selectExpr(*keys, "samples", explode_ids)


def permute_samples(
    counts: DataFrame,
    keys: Sequence[str],
    seed: int,
    samples_per_bin: int = SAMPLES_PER_BIN,
) -> DataFrame:
    """Build a random permutation per row of ``counts``, assigning a ``place`` to each ``sample_id`` below ``samples``.

    Samples are ordered by a seeded hash, so the result does not depend on how the input is partitioned.
    They are ranked within random bins, so the dataset-wide window only processes the bin sizes.
    """
    sample_key = ", ".join([*keys, "sample_id"])
    binned = _generate_sample_ids(counts, keys, samples_per_bin).selectExpr(
        "*",
        f"pmod(xxhash64({seed}L, 'bin', {sample_key}), ceil(samples / {samples_per_bin})) AS bin",
    )
    sorted_by_hash = f"sort_array(collect_list(struct(xxhash64({seed}L, 'order', {sample_key}) AS draw, sample_id)))"
    bins = aggregate(
        binned, [*keys, "samples", "bin"], f"{sorted_by_hash}.sample_id AS members"
    )
    offset_expr = f"sum(bin_size) OVER (PARTITION BY {', '.join(keys)} ORDER BY bin) - bin_size AS first_place"
    bin_offsets = aggregate(binned, [*keys, "bin"], "count(*) AS bin_size").selectExpr(
        *keys, "bin", offset_expr
    )
    ranked = bins.join(bin_offsets, [*keys, "bin"]).selectExpr(
        "*", "posexplode(members) AS (i, sample_id)"
    )
    return ranked.selectExpr(*keys, "sample_id", "first_place + i AS place", "samples")


def split_samples(
    counts: DataFrame, validation_pct: int, seed: int | None, gap: int = 0
) -> DataFrame:
    """Assign each dataset's samples to the ``subset`` 'train' or 'validation', rounding the training size down.

    With a seed the split is random. With ``None`` the latest samples form the validation set, and the ``gap``
    samples before them are moved from training to the subset 'gap'.
    """
    if not 0 <= validation_pct <= 100:
        raise ValueError("the validation share must lie between 0 and 100 percent")
    if seed is None:
        ranked = _generate_sample_ids(counts, DATASET_KEY, SAMPLES_PER_BIN).selectExpr(
            "*", "sample_id AS place"
        )
    else:
        ranked = permute_samples(counts, DATASET_KEY, seed)
    validation_start = f"samples * {100 - validation_pct} div 100"
    train_samples = f"greatest({validation_start} - {gap}, 0)"
    subset = f"if(place < {train_samples}, 'train', if(place < {validation_start}, 'gap', 'validation')) AS subset"
    return ranked.selectExpr(
        *DATASET_KEY,
        "sample_id",
        subset,
        "samples",
        f"{train_samples} AS train_samples",
    )


def assign_epoch_batches(
    counts: DataFrame, epochs: int, batch_size: int, seed: int
) -> DataFrame:
    """Assign each dataset's samples to batches, using a new random permutation for every ``epoch``."""
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch size must be positive")
    per_epoch = counts.selectExpr("*", f"explode(sequence(1, {epochs})) AS epoch")
    return permute_samples(per_epoch, [*DATASET_KEY, "epoch"], seed).selectExpr(
        *DATASET_KEY,
        "epoch",
        "sample_id",
        "place",
        f"place div {batch_size} AS batch_no",
        "samples",
        f"(samples + {batch_size - 1}) div {batch_size} AS batches",
    )
