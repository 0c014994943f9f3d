"""Build look-back windows for multiple forecast origins from a single copy of each turbine's buckets.

Windows for nearby origins overlap almost entirely, so Spark pre-aggregates the readings into per-bucket sums, each
valid for a range of origins, and shuffles them only once. Each task then slides the window over those sums. In this
module, an origin is represented by its *boundary*, the number of slots since the epoch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.config import RecordType
from gustline.runtime import aggregate

_BUCKET_VERSION_COLUMNS = ("bucket", "known_from", "known_until", "_latest")


def _sum_count_columns(measures: Sequence[str]) -> list[str]:
    return [f"{m}_{stat}" for stat in ("sum", "count") for m in measures]


def compute_bucket_sums(versions: DataFrame, record: RecordType) -> DataFrame:
    """Sum and count each measure in the ``build_reading_versions`` output per turbine, bucket and validity range."""
    return aggregate(
        versions,
        ["turb_id", *_BUCKET_VERSION_COLUMNS],
        *[f"coalesce(sum({m}), 0D) AS {m}_sum" for m in record.measures],
        *[f"count({m}) AS {m}_count" for m in record.measures],
    )


def collect_sums_sql(record: RecordType) -> str:
    """Return SQL that collects a group's ``compute_bucket_sums`` rows into ``entries``, skipping null buckets."""
    entry_expr = f"struct({', '.join([*_BUCKET_VERSION_COLUMNS, *_sum_count_columns(record.measures)])})"
    return f"collect_list(if(bucket IS NULL, NULL, {entry_expr})) AS entries"


def fill_look_back(means: np.ndarray, *, end_labels: bool = True) -> np.ndarray:
    """Fill NaN gaps in a (series, buckets) array of means using the ``regularize`` rules, preserving its shape."""
    slots, offset = means.shape[1], int(end_labels)
    # Append a sentinel 0 to each series so that a gap cannot extend into the next series after flattening.
    padded = np.empty((len(means), slots + 2))
    (
        padded[:, 0 if end_labels else slots],
        padded[:, offset : offset + slots],
        padded[:, -1],
    ) = (np.nan, means, 0)
    values = padded.reshape(-1)
    is_missing = np.isnan(values)
    starts, stops = np.flatnonzero(np.diff(is_missing, prepend=False)).reshape(-1, 2).T
    lengths = stops - starts
    start_pos = starts % (slots + 2)
    left = values[starts - 1]
    right = values[stops]
    values[is_missing] = np.repeat(
        np.where(start_pos > 0, left, np.where(lengths < slots, right, 0)), lengths
    )
    interior = np.flatnonzero((start_pos > 0) & (start_pos + lengths <= slots))
    gap_idx = np.repeat(interior, lengths[interior])
    step = np.arange(len(gap_idx)) - np.repeat(
        np.cumsum(lengths[interior]) - lengths[interior], lengths[interior]
    )
    values[starts[gap_idx] + step] += (right[gap_idx] - left[gap_idx]) * (
        (step + 1) / (lengths[gap_idx] + 1)
    )
    return padded[:, :slots]


def _shift_window(window: np.ndarray, steps: int, fill_value: float) -> np.ndarray:
    """Advance the window by ``steps`` along the last axis, padding the end with ``fill_value``."""
    return np.concatenate(
        [window[..., steps:], np.full_like(window[..., :steps], fill_value)], axis=-1
    )


class BucketSums(NamedTuple):
    """``compute_bucket_sums`` output for a small batch of ``turbines`` (indexed from 0), sorted by bucket."""

    turbines: int
    turbine: np.ndarray
    bucket: np.ndarray
    known_from: np.ndarray
    known_until: np.ndarray
    latest: np.ndarray
    tallies: np.ndarray

    @classmethod
    def of(
        cls,
        entry_lists: pa.ListArray,
        turbine_indices: np.ndarray,
        measures: Sequence[str],
    ) -> BucketSums:
        """Build from the lists produced by ``collect_sums_sql`` and the turbine index of each list."""
        entries = entry_lists.flatten()
        turbine = np.repeat(turbine_indices, entry_lists.value_lengths().to_numpy())
        bucket, *validity = (
            entries.field(name).to_numpy(zero_copy_only=False)
            for name in _BUCKET_VERSION_COLUMNS
        )
        stats = np.stack(
            [entries.field(name).to_numpy() for name in _sum_count_columns(measures)],
            axis=1,
        )
        order = np.lexsort([*validity, turbine, bucket])
        return cls(
            int(turbine_indices.max()) + 1,
            *(column[order] for column in (turbine, bucket, *validity, stats)),
        )

    def with_hindsight(self) -> BucketSums:
        """Return a copy that treats the latest version of every reading as available immediately."""
        return self._replace(
            known_from=self.bucket + 1,
            known_until=np.where(self.latest, 2**62, self.bucket),
        )

    def look_backs(
        self, boundaries: Sequence[int], slots: int, *, end_labels: bool = True
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a mask of reporting turbines and a filled (turbines, measures, slots) array for each boundary.

        ``boundaries`` must be in ascending order.
        """
        means = np.full((self.turbines, self.tallies.shape[1] // 2, slots), np.nan)
        prev_boundary = boundaries[0] - slots
        for boundary in boundaries:
            window = slice(*np.searchsorted(self.bucket, [boundary - slots, boundary]))
            is_valid = (self.known_from[window] <= boundary) & (
                boundary < self.known_until[window]
            )
            valid_idx = window.start + np.flatnonzero(is_valid)
            cell_idx = (self.bucket[valid_idx] - boundary + slots) * self.turbines + (
                turbine := self.turbine[valid_idx]
            )
            # Recompute means only for buckets that received a point since the previous origin.
            is_stale = np.zeros(slots * self.turbines, bool)
            is_stale[cell_idx[self.known_from[valid_idx] > prev_boundary]] = True
            stale_cells, group_starts = np.unique(
                cell_idx[in_stale_cell := is_stale[cell_idx]], return_index=True
            )
            sums, counts = np.hsplit(
                np.add.reduceat(self.tallies[valid_idx[in_stale_cell]], group_starts), 2
            )
            means = _shift_window(means, boundary - prev_boundary, np.nan)
            prev_boundary = boundary
            means[stale_cells % self.turbines, :, stale_cells // self.turbines] = (
                sums / np.where(counts > 0, counts, np.nan)
            )
            filled = fill_look_back(
                means.reshape(-1, slots), end_labels=end_labels
            ).reshape(means.shape)
            yield np.bincount(turbine, minlength=self.turbines) > 0, filled


class SeriesSegment(NamedTuple):
    """A contiguous range of time labels for a small batch of turbines, beginning at slot ``start``.

    ``values`` has shape (turbines, measures, labels). For each turbine and label, ``writes`` counts the look-back
    windows covering it, and ``boundary`` holds the boundary of the latest one.
    """

    start: int
    boundary: np.ndarray
    writes: np.ndarray
    values: np.ndarray

    @classmethod
    def before(
        cls, boundary: int, is_present: np.ndarray, values: np.ndarray
    ) -> SeriesSegment:
        """Build a segment from the look-back window ending at ``boundary``, for turbines flagged in ``is_present``."""
        writes = np.outer(is_present, np.ones(values.shape[2], int))
        return cls(
            boundary - values.shape[2], np.full_like(writes, boundary), writes, values
        )


def merge_look_backs(look_backs: Iterable[SeriesSegment]) -> Iterator[SeriesSegment]:
    """Merge look-back windows given in ascending order, keeping the latest finite value of each measure."""
    merged = next(look_backs := iter(look_backs))
    for segment in look_backs:
        steps = segment.start - merged.start
        yield SeriesSegment(merged.start, *(array[..., :steps] for array in merged[1:]))
        has_writes = segment.writes > 0
        prev_values = _shift_window(
            np.where(merged.writes[:, None] > 0, merged.values, np.nan), steps, np.nan
        )
        merged = SeriesSegment(
            segment.start,
            np.where(
                has_writes, segment.boundary, _shift_window(merged.boundary, steps, 0)
            ),
            segment.writes + _shift_window(merged.writes, steps, 0),
            np.where(
                has_writes[:, None] & np.isfinite(segment.values),
                segment.values,
                prev_values,
            ),
        )
    yield merged
