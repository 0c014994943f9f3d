"""Keyed merge-on-read tables on plain Parquet, with last-write-wins semantics.

An upsert never rewrites existing rows. It appends a *batch* partitioned by date, and readers deduplicate by key with
a single aggregation, so write cost depends only on the new rows, not on the size of the store. Each write attempt has
its own folder, and the manifest references only the latest completed attempt of a batch. Partial writes are therefore
never visible, and a retry fully replaces the previous attempt, even if it writes no rows.

Storage is reclaimed in two steps: ``compact`` merges the versions of each key and *retires* their source folders, and
``expire`` cleans up those folders after a grace period. A reader that needs point-in-time reads places a retention
*hold*. Versions that became known after the earliest hold are not compacted, and reads as of a time before the
compaction *horizon* are rejected.
"""

from __future__ import annotations

import time
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from operator import attrgetter, itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.config import DAY, HOUR, TURBINE, DEFAULT_MAINTENANCE, RecordType, Upkeep
from gustline.functions.numbers import is_finite
from gustline.functions.time import (
    BEGINNING,
    END,
    Span,
    ceil_bucket_index,
    bucket_index,
    merge_spans,
    coarse_span_filter,
    utc_date,
)
from gustline.functions.versions import newest
from gustline.runtime import aggregate, create_empty_df, set_default_conf, union_all
from gustline.sources.files import Folder
from gustline.sources.manifest import (
    LEVELS,
    WHOLE_DAY,
    Contents,
    Segment,
    commit,
    drop_old_versions,
    read_contents,
)
from gustline.sources.tables import SCHEMAS, columns_ddl

#: A lookup that covers more distinct hours than this falls back to a full scan instead of collecting them all.
MAX_LISTED_HOURS = 20_000

#: Row versions per task: the minimum that justifies the task overhead, and the maximum average that fits in memory.
MIN_TASK_VERSIONS = 50_000
MAX_TASK_VERSIONS = 400_000

#: Generated sequence numbers start here so that they sort after all rows imported from a write log.
FIRST_GENERATED_SEQ = 1 << 62
_GENERATION_BITS = 24

_START = "start"
_APPENDED = "appended"
_COMPACTED = "compacted"
_HELD = "held"
_RUN_TIME_EXPR = "timestamp_seconds(origin)"
_LONG_TERM_WRITE_OPTIONS = {"compression": "zstd"}

#: Maximum concurrent file writers per task before it falls back to sorting by partition. Each buffers one row group.
_OPEN_FILES, _ROW_GROUP_BYTES = 8, 32 << 20

#: Folders this process has written and not yet deleted, keyed by store and attempt. No other folders are ever deleted.
_written: dict[tuple[str, str], set[str]] = {}


class HorizonError(LookupError):
    """Raised when a point-in-time read requests a time before the store's compaction horizon."""


@dataclass(frozen=True)
class Store:
    """A table defined by its schema, key columns, precedence columns (see ``newest``) and partitioning time column.

    Only versions that satisfy the SQL predicate ``usable`` are considered. ``rules`` holds custom aggregations for
    columns that are not simply taken from the latest version. A store without precedence or rules keeps all its rows.
    ``known`` is a SQL expression for the time a version became known, and is required for retention holds.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    time: str = "ts"
    usable: str = "true"
    rules: Mapping[str, str] = field(default_factory=dict)
    known: str | None = None
    _runs: dict[str, list[Segment]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def write(
        self, rows: DataFrame, batch: str, *, hourly: bool = False, gather: bool = True
    ) -> None:
        """Upsert ``rows``, overwriting the named batch. ``hourly`` partitions them by hour for ``around`` lookups.

        ``gather=False`` skips the rebalance before the write, which works well when each task has only a few dates.
        """
        new_segments = self._attempt(rows, f"'{batch}'", hourly=hourly, gather=gather)
        self._swap(new_segments, lambda segment: segment.batch == batch)

    def write_runs(
        self,
        rows: DataFrame,
        batches: Mapping[int, str],
        *,
        overrule: bool = False,
        gather: bool = True,
    ) -> None:
        """Like ``write``, but route each ``origin`` to its batch in ``batches`` and assign the rows a ``seq``.

        The run with the later origin takes precedence, regardless of write order or retries. With ``overrule``, a run
        instead overrides all stored data and can only be superseded by runs at or after the latest origin.
        """
        if not batches:
            return
        snapshot = self.contents()
        origin_expr = (
            f"greatest(origin, {snapshot.latest_origin})" if overrule else "origin"
        )
        seq_expr = f"{FIRST_GENERATED_SEQ + snapshot.generation + overrule} + shiftleft(bigint({origin_expr}), {_GENERATION_BITS}) AS seq"
        origins = {name: origin for origin, name in batches.items()}
        map_args = ", ".join(f"{origin}L, '{name}'" for origin, name in batches.items())
        new_segments = self._attempt(
            rows.selectExpr("*", seq_expr),
            f"map({map_args})[origin]",
            origins,
            gather=gather,
        )
        high_water_marks = {
            "latest_origin": max(batches),
            "generation": snapshot.generation + 2 * overrule,
        }
        self._swap(
            new_segments, lambda segment: segment.batch in origins, **high_water_marks
        )
        self._runs.clear()
        self._runs.update(
            {
                name: [segment for segment in new_segments if segment.batch == name]
                for name in origins
            }
        )

    def take_over(self, log: DataFrame) -> None:
        """Bootstrap the store from a write log. Does nothing if it has already been bootstrapped."""
        if not self.contents().started:
            self._swap(
                self._attempt(log, f"'{_START}'", gather=False),
                lambda segment: segment.batch == _START,
                started=True,
            )

    def append_unseen(self, rows: DataFrame, dedup_keys: Sequence[str] = ()) -> None:
        """Append only the rows whose key is not already stored, so that reruns are idempotent.

        ``dedup_keys`` distinguishes between versions of the same key. A version that has been compacted may be
        appended again, which does not change the current row for its key.
        """
        existing_df = self.around(rows, [_APPENDED] if dedup_keys else None)
        new_df = rows.join(existing_df, list(dedup_keys or self.keys), "left_anti")
        self._swap(
            self._attempt(new_df, f"'{_APPENDED}'", hourly=True), lambda segment: False
        )

    def hold(self, reader: str, as_of: int | None = None) -> int:
        """Place a hold for ``reader`` on versions that became known after ``as_of`` (epoch seconds); return that time.

        By default, the reader's existing hold is renewed at the same position. A new reader then holds all versions.
        """
        if self.known is None:
            raise ValueError(
                f"{self.path} does not record when its versions became known"
            )
        if as_of is None:
            as_of, _ = self.contents().holds.get(reader, (BEGINNING, None))
        commit(
            self._folder,
            lambda manifest: manifest._replace(
                holds={**manifest.holds, reader: (as_of, time.time())}
            ),
        )
        return as_of

    def held_by_others(self, reader: str, as_of: int) -> bool:
        """Return whether any reader other than ``reader`` has a hold earlier than ``as_of``."""
        return any(
            hold_time < as_of
            for name, (hold_time, _) in self.contents().holds.items()
            if name != reader
        )

    def release(self, readers: Collection[str]) -> None:
        """Release the holds of ``readers`` that will not run again, without waiting for their leases to expire."""

        def remove_holds(manifest: Contents) -> Contents:
            return manifest._replace(
                holds={
                    reader: hold
                    for reader, hold in manifest.holds.items()
                    if reader not in readers
                }
            )

        if self.contents().holds.keys() & set(readers):
            commit(self._folder, remove_holds)

    def preview(self, versions: DataFrame, cutoff: int = END) -> DataFrame:
        """Dry-run ``compact`` on ``versions``, assuming the earliest hold is at ``cutoff`` (epoch seconds).

        Returns, per ``store_date``, the number of ``versions``, the ``current_rows`` they resolve to, and how many are
        ``held`` or ``removable``. Store columns missing from ``versions`` are treated as null.
        """
        held_expr = self._held_beyond(cutoff)
        counts_by_key = aggregate(
            union_all([create_empty_df(self.spark, self.schema), versions]),
            self.keys,
            "count(*) AS writes",
            f"count_if({self.usable}) AS usable_writes",
            f"count_if({held_expr}) AS held_writes",
            f"count_if({self.usable} AND NOT {held_expr}) AS merged_writes",
        )
        return aggregate(
            counts_by_key,
            [f"{utc_date(self.time)} AS store_date"],
            "sum(writes) AS versions",
            "count_if(usable_writes > 0) AS current_rows",
            "sum(held_writes) AS held",
            "sum(writes - held_writes) - count_if(merged_writes > 0) AS removable",
        )

    def compact(
        self,
        lease_seconds: int = DEFAULT_MAINTENANCE.lease_seconds,
        *,
        sparing: str | None = None,
    ) -> None:
        """Deduplicate the versions that are not under a hold. Reads at or after the horizon are unaffected.

        Only date partitions with new batches are rewritten, or hour partitions if the store is partitioned by hour.
        The batch named by ``sparing`` and runs after the earliest hold are skipped and can still be overwritten.
        """
        snapshot = self.contents()
        cutoff = snapshot.least_hold(lease_seconds)
        candidates = [
            segment
            for segment in snapshot.segments
            if segment.batch != sparing and (segment.known_from or BEGINNING) <= cutoff
        ]
        hourly = all(segment.hour != WHOLE_DAY for segment in candidates)
        get_partition = attrgetter("hours" if hourly else "date")
        changed_partitions = {
            get_partition(segment)
            for segment in candidates
            if segment.batch != _COMPACTED
        }
        if cutoff == BEGINNING or not (
            old_segments := {
                segment
                for segment in candidates
                if get_partition(segment) in changed_partitions
            }
        ):
            return
        versions = self._read(old_segments)
        held_expr = self._held_beyond(cutoff)
        compactable_df = self.by_key(versions.where(f"NOT {held_expr}"))
        batch_dfs = {
            _COMPACTED: (
                self.current(compactable_df)
                if self.precedence or self.rules
                else compactable_df
            )
        }
        if cutoff != END:
            batch_dfs[_HELD] = self.by_key(versions.where(held_expr))
        rows = union_all(
            df.withColumn("batch", F.lit(name)) for name, df in batch_dfs.items()
        )
        layout = {"hourly": hourly, "gather": False, "order": [self.time, *self.keys]}
        new_segments = self._attempt(rows, "batch", {_HELD: cutoff + 1}, **layout)
        self._swap(
            new_segments,
            old_segments.__contains__,
            lambda manifest: old_segments.issubset(manifest.segments)
            and manifest.least_hold(lease_seconds) >= cutoff,
            generation=snapshot.generation + 1,
            horizon=self._last_known(new_segments) if cutoff == END else cutoff,
        )

    def expire(
        self, grace_seconds: int = DEFAULT_MAINTENANCE.grace_seconds
    ) -> list[str]:
        """Expire the folders that were retired at least ``grace_seconds`` ago.

        Folders written by this process are deleted, as are its old manifest versions. The remaining paths are returned
        and also written to a new text file under ``_expired`` for external cleanup.
        """
        drop_old_versions(self._folder, grace_seconds)
        expired = {
            name
            for name, retired_at in self.contents().retired.items()
            if retired_at + grace_seconds <= time.time()
        }
        if not expired:
            return []
        remaining_paths = [
            f"{self.path}/{name}"
            for name in sorted(expired)
            if not self._remove_if_own(name)
        ]
        if remaining_paths:
            self._folder.publish(
                f"_expired/{uuid.uuid4().hex}.txt",
                "".join(f"{path}\n" for path in remaining_paths),
            )

        def remove_expired(manifest: Contents) -> Contents:
            return manifest._replace(
                retired={
                    name: retired_at
                    for name, retired_at in manifest.retired.items()
                    if name not in expired
                }
            )

        commit(self._folder, remove_expired)
        return remaining_paths

    def tidy(
        self, upkeep: Upkeep = DEFAULT_MAINTENANCE, *, sparing: str | None = None
    ) -> list[str]:
        """Run ``compact`` followed by ``expire``."""
        self.compact(upkeep.lease_seconds, sparing=sparing)
        return self.expire(upkeep.grace_seconds)

    def contents(self) -> Contents:
        return read_contents(self._folder)

    def log(self) -> DataFrame:
        """Return every stored version with its ``date`` and ``batch``."""
        return self._read(self.contents().segments)

    def between(self, start: int, stop: int, known_at: int = END) -> DataFrame:
        """Return the versions with ``start <= time < stop``; see ``within``."""
        return self.within([(start, stop)], known_at)

    def within(self, spans: Iterable[Span], known_at: int = END) -> DataFrame:
        """Return a superset of the versions whose time falls in ``spans``, pruning non-overlapping partitions.

        For point-in-time reads, pass the earliest as-of time as ``known_at``. Raises ``HorizonError`` if it is before
        the compaction horizon.
        """
        manifest, spans = self.contents(), merge_spans(spans)
        if known_at < manifest.horizon:
            raise HorizonError(
                f"{self.path} no longer knows second {known_at}; it is merged up to {manifest.horizon}"
            )

        def overlaps_spans(segment: Segment) -> bool:
            span_index = bisect_right(
                spans, segment.hours.start * HOUR, key=itemgetter(1)
            )
            return (
                span_index < len(spans)
                and spans[span_index][0] < segment.hours.stop * HOUR
            )

        return self._read(list(filter(overlaps_spans, manifest.segments))).where(
            coarse_span_filter(self.time, spans)
        )

    def last_day(self) -> DataFrame:
        """Return the versions in the latest non-empty date partition."""
        segments = self.contents().segments
        latest = max(segments, key=attrgetter("hours.start"), default=None)
        return self._read(
            [segment for segment in segments if segment.date == latest.date]
        )

    def batches(self, names: Iterable[str]) -> DataFrame:
        """Return the rows of the named batches, unless they have been compacted.

        The runs most recently written through this instance stay readable after compaction, so maintenance between
        two steps of a cycle does not disrupt it.
        """
        names = set(names)
        uncached_names = names - self._runs.keys()
        cached_segments = [
            segment for name in names - uncached_names for segment in self._runs[name]
        ]
        return self._read(
            cached_segments
            + [
                segment
                for segment in self.contents().segments
                if segment.batch in uncached_names
            ]
        ).drop("date", "batch")

    def around(
        self, rows: DataFrame, batches: Collection[str] | None = None
    ) -> DataFrame:
        """Return a superset of the versions in the same hours as ``rows``, optionally limited to ``batches``."""
        segments = [
            segment
            for segment in self.contents().segments
            if batches is None or segment.batch in batches
        ]
        hour_rows = (
            rows.selectExpr(bucket_index(self.time, HOUR))
            .distinct()
            .take(MAX_LISTED_HOURS + 1)
            if segments
            else []
        )
        if len(hours := {hour for (hour,) in hour_rows}) <= MAX_LISTED_HOURS:
            segments = [
                segment for segment in segments if not hours.isdisjoint(segment.hours)
            ]
        return self._read(segments)

    def by_key(self, versions: DataFrame) -> DataFrame:
        """Range-partition ``versions`` by time and key, with enough partitions that ``current`` does not spill.

        Most keys have only one version per file, so map-side aggregation would use memory without reducing the shuffle.
        """
        row_count = versions.count()
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(parallelism, row_count // MIN_TASK_VERSIONS),
            row_count // MAX_TASK_VERSIONS + 1,
        )
        return versions.repartitionByRange(
            num_partitions, *sorted(self.keys, key=lambda name: name != self.time)
        )

    def current(
        self, versions: DataFrame | None = None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate ``versions`` (the whole store by default) to the current row per key and ``by`` group."""
        value_cols = [name for name in self._types if name not in self.keys]
        agg_exprs = [
            f"{self.rules.get(name) or newest(name, self.precedence)} AS {name}"
            for name in value_cols
        ]
        versions = self.by_key(self.log()) if versions is None else versions
        return aggregate(versions.where(self.usable), [*by, *self.keys], *agg_exprs)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _types(self) -> dict[str, str]:
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.schema)
        }

    def _read(self, segments: Collection[Segment]) -> DataFrame:
        schema = f"{self.schema}, date date, batch string"
        if not segments:
            return create_empty_df(self.spark, schema)
        # Read the batch folder when all of its segments are selected, to avoid a Spark file listing job.
        segment_counts = Counter(segment.folder(2) for segment in segments)
        folders = {
            (
                segment.folder(2)
                if segment_counts[segment.folder(2)] == segment.siblings
                else segment.folder()
            )
            for segment in segments
        }
        reader = self.spark.read.schema(
            f"{schema}, attempt string, hour string"
        ).option("basePath", self.path)
        versions = reader.parquet(*[f"{self.path}/{name}" for name in sorted(folders)])
        return versions.selectExpr(*self._types, "date", "batch")

    def _held_beyond(self, cutoff: int) -> str:
        return (
            "false"
            if cutoff == END
            else f"coalesce({self.known} > timestamp_seconds({cutoff}), false)"
        )

    def _last_known(self, segments: Collection[Segment]) -> int:
        if self.known is None:
            return BEGINNING
        max_known_expr = (
            f"coalesce({ceil_bucket_index(f'max({self.known})', 1)}, {BEGINNING})"
        )
        return self._read(segments).selectExpr(max_known_expr).first()[0]

    def _attempt(
        self,
        rows: DataFrame,
        batch_expr: str,
        known_from: Mapping[str, int] | None = None,
        *,
        hourly: bool = False,
        gather: bool = True,
        order: Sequence[str] = (),
    ) -> list[Segment]:
        """Stage ``rows`` in a new folder that is not yet visible to readers. The folder is deleted if the write fails.

        ``gather`` rebalances rows so tasks do not each write every date. ``order`` sorts within files for compression.
        """
        input_cols = {name: name for name in rows.columns}
        partition_cols = LEVELS[1:]
        attempt = f"attempt={uuid.uuid4().hex}"
        hour_expr = (
            f"pmod({bucket_index(self.time, HOUR)}, {DAY // HOUR})"
            if hourly
            else f"'{WHOLE_DAY}'"
        )
        projected_df = rows.selectExpr(
            *[
                f"CAST({input_cols.get(name, 'NULL')} AS {data_type}) AS {name}"
                for name, data_type in self._types.items()
            ],
            *[
                f"{expr} AS {name}"
                for name, expr in zip(
                    partition_cols, (batch_expr, utc_date(self.time), hour_expr)
                )
            ],
        )
        output_df = (
            projected_df.hint("rebalance", *partition_cols) if gather else projected_df
        )
        writer = (
            output_df.sortWithinPartitions(*partition_cols, *order).write.options(
                **_LONG_TERM_WRITE_OPTIONS
            )
            if order
            else output_df.write
        )
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        set_default_conf(
            rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
        )
        try:
            writer.parquet(f"{self.path}/{attempt}", partitionBy=list(partition_cols))
        except Exception:
            self._folder.remove(attempt)
            raise
        _written[self.path, attempt] = folders = set(
            self._folder.matching(f"{attempt}/batch=*/date=*/hour=*")
        )
        self._remove_if_empty(attempt)
        new_segments = [Segment.of_folder(name) for name in sorted(folders)]
        segment_counts = Counter(segment.batch for segment in new_segments)
        return [
            segment._replace(
                siblings=segment_counts[segment.batch],
                known_from=(known_from or {}).get(segment.batch),
            )
            for segment in new_segments
        ]

    def _remove_if_own(self, folder: str) -> bool:
        attempt = folder.partition("/")[0]
        if is_owned := folder in _written.get((self.path, attempt), ()):
            self._folder.remove(folder)
            _written[self.path, attempt].remove(folder)
            self._remove_if_empty(attempt)
        return is_owned

    def _remove_if_empty(self, attempt: str) -> None:
        if not _written[self.path, attempt]:
            self._folder.remove(attempt)
            del _written[self.path, attempt]

    def _swap(
        self,
        new_segments: Sequence[Segment],
        should_replace: Callable[[Segment], bool],
        precondition: Callable[[Contents], bool] = lambda manifest: True,
        **high_water_marks: int,
    ) -> None:
        """Commit ``new_segments``, retire segments matching ``should_replace``, and advance ``high_water_marks``."""

        def update_manifest(manifest: Contents) -> Contents:
            if not precondition(manifest):
                for segment in new_segments:
                    self._remove_if_own(segment.folder())
                raise RuntimeError(
                    f"{self.path} was rewritten or held meanwhile; nothing has changed, so try again"
                )
            return manifest._replace(
                segments=(
                    *[
                        existing
                        for existing in manifest.segments
                        if not should_replace(existing)
                    ],
                    *new_segments,
                ),
                retired={
                    **manifest.retired,
                    **{
                        existing.folder(): time.time()
                        for existing in manifest.segments
                        if should_replace(existing)
                    },
                },
                **{
                    name: max(value, getattr(manifest, name))
                    for name, value in high_water_marks.items()
                },
            )

        commit(self._folder, update_manifest)


def open_raw_store(spark: SparkSession, path: str) -> Store:
    """Open the store of raw points of any record type. Points from messages override those from a write log."""
    keys = ("measurement", "turb_id", "ts", "field_name")
    schema = f"{SCHEMAS['raw_points']}, message_id bigint"
    return Store(
        spark,
        path,
        schema,
        keys,
        ("message_id", "seq"),
        usable=is_finite("val"),
        known="written_at",
    )


def open_reading_store(
    spark: SparkSession, path: str, record: RecordType = TURBINE
) -> Store:
    """Open the store of typed readings, with one row per accepted message."""
    schema = f"message_id bigint, turb_id string, ts timestamp, {columns_ddl(record.measures)}"
    return Store(spark, path, schema, ("message_id",))


def open_quarantine_store(spark: SparkSession, path: str) -> Store:
    """Open the store of rejected messages, with their body and rejection reason."""
    schema = "message_id bigint, received_at timestamp, reason string, body string"
    return Store(spark, path, schema, ("message_id",), time="received_at")


def open_series_store(
    spark: SparkSession, path: str, record: RecordType = TURBINE
) -> Store:
    """Open the store of regular time series, a write log that resolves each measure to its latest finite value.

    ``origin`` identifies the run that wrote a row, if any. Each current row counts the ``writes`` made by runs and the
    versions ``inherited`` from an imported write log, including those that have been compacted.
    """
    count_conditions = {"writes": "origin IS NOT NULL", "inherited": "origin IS NULL"}
    schema = f"turb_id string, ts timestamp, {columns_ddl(record.measures)}, {columns_ddl(['origin', 'seq', *count_conditions], 'bigint')}"
    rules = {name: newest(name, ["seq"], is_finite(name)) for name in record.measures}
    rules |= {
        name: f"sum(coalesce({name}, int({condition})))"
        for name, condition in count_conditions.items()
    }
    return Store(
        spark,
        path,
        schema,
        ("turb_id", "ts"),
        ("seq",),
        rules=rules,
        known=_RUN_TIME_EXPR,
    )


def get_look_back_batch_names(
    origins: Iterable[int], slots: int, slot_seconds: int
) -> dict[int, str]:
    """Return the series store batch name for each origin's look-back window. All jobs use the same names."""
    return {origin: f"{origin}-{slots}x{slot_seconds}" for origin in origins}


def open_forecast_store(
    spark: SparkSession, path: str, record: RecordType = TURBINE
) -> Store:
    """Open the forecast write log. Imported rows have no ``step``, ``farm_id``, ``model_id`` or ``origin``."""
    schema = (
        "turb_id string, step int, farm_id bigint, issued_at timestamp, ts timestamp, model_id bigint, "
        f"{columns_ddl(record.targets)}, origin bigint, seq bigint"
    )
    all_finite_expr = " AND ".join(map(is_finite, record.targets))
    return Store(
        spark,
        path,
        schema,
        ("turb_id", "ts"),
        ("seq",),
        usable=all_finite_expr,
        known="issued_at",
    )


def open_delivery_log(
    spark: SparkSession, path: str, record: RecordType = TURBINE
) -> Store:
    """Open the log of forecasts a stream emitted at each ``origin``. Later origins never overwrite earlier ones."""
    schema = f"origin bigint, turb_id string, ts timestamp, model_id bigint, {columns_ddl(record.targets)}"
    return Store(spark, path, schema, ("origin", "turb_id", "ts"), known=_RUN_TIME_EXPR)
