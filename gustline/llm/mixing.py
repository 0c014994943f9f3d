"""Mixing sources to target weights by weighted fair queueing (Demers et al., 1989).

Each source is a queue of its shuffled documents, repeated for a few epochs. A document's virtual finish time is its
source's cumulative word count, including the document, divided by the source's weight. When sorted by finish time,
every prefix of the mixture contains the sources in proportion to their weights, and an exhausted source's share is
redistributed to the others. The mixture is this ordering, truncated at the word budget.

Both cumulative sums are prefix scans over ranges of documents, so a large source is spread across many tasks and the
number of sources is unlimited. The text column is excluded from the sorts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.frames import (
    nest_doc_columns,
    map_batches,
    stage,
    unnest_doc_columns,
    with_sum_before,
)
from gustline.llm.words import Words
from gustline.runtime import aggregate


def _join_on_source(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Left-join on ``source`` using null-safe equality."""
    right_df = sources_df.withColumnRenamed("source", "other_source")
    return df.join(right_df, F.expr("source <=> other_source"), "left").drop(
        "other_source"
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources_df = stage(docs.selectExpr("string(source) AS source").distinct())
    ranked_df = with_sum_before(sources_df, [F.asc_nulls_last("source")], "1", "rank")
    return ranked_df.select(
        "source",
        F.lit(list(cycle))[(ranked_df["rank"] % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


@dataclass(frozen=True)
class SourceMixture:
    """A mixture of ``docs`` that samples each ``source`` according to its ``weight`` in the ``weights`` table.

    It contains at most ``budget`` words (by default, the total word count of ``docs``) and includes each document at
    most ``max_epochs`` times. The result is deterministic for a given ``seed``, regardless of partitioning.

    Null is treated as a separate source. Sources without a positive weight and documents without words are excluded.
    Duplicate rows count as separate documents. Ties in finish time are broken by shuffle order, then by ``doc_id``.
    """

    docs: DataFrame
    weights: DataFrame
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "a mix needs at least one epoch, and its budget cannot be negative"
            )

    @cached_property
    def _sizes(self) -> DataFrame:
        keyed_df = nest_doc_columns(self.docs, "source").select(
            "key", "doc.doc_id", "source", "text"
        )
        sizes_df = map_batches(
            keyed_df,
            lambda batch: {"size": Words(batch["text"]).counts},
            "size bigint",
            carry=keyed_df.columns[:-1],
        )
        return stage(
            sizes_df.selectExpr("*", "monotonically_increasing_id() AS row_no")
        )

    @cached_property
    def _sources(self) -> DataFrame:
        totals_df = aggregate(self._sizes, ["source"], "sum(size) AS source_size")
        weights_df = aggregate(
            self.weights.where("weight > 0"),
            ["string(source) AS source"],
            "max(weight) AS weight",
        )
        return stage(
            _join_on_source(totals_df, weights_df).withColumn(
                "weight", F.expr("coalesce(double(weight), 0D)")
            )
        )

    @cached_property
    def _budget(self) -> int:
        if self.budget is not None:
            return self.budget
        return self._sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]

    def targets(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``, ``weight`` and ``target`` word count.

        The budget is allocated by weight, and any share a source cannot fill is redistributed among the others.
        """
        capacity_expr = f"source_size * {self.max_epochs}"
        words_per_weight = 0.0
        while True:
            exhausted_expr = f"{capacity_expr} <= weight * {words_per_weight!r}D"
            allocated_words, active_weight = self._sources.selectExpr(
                f"sum(if({exhausted_expr}, {capacity_expr}, 0))",
                f"sum(if({exhausted_expr}, 0D, weight))",
            ).first()
            if (
                not active_weight
                or (self._budget - allocated_words) / active_weight <= words_per_weight
            ):
                return self._sources.selectExpr(
                    "*",
                    f"least(double({capacity_expr}), weight * {words_per_weight!r}D) AS target",
                )
            words_per_weight = (self._budget - allocated_words) / active_weight

    @cached_property
    def _schedule(self) -> DataFrame:
        """One row per occurrence of a document in the mixture."""
        order_cols = ["draw", "key", "row_no"]
        hashed_df = self._sizes.where("size > 0").selectExpr(
            "* EXCEPT (doc_id)", f"xxhash64(key, {self.seed}) AS draw"
        )
        queued_df = with_sum_before(hashed_df, ["source", *order_cols], "size", "ahead")
        queue_starts_df = stage(
            _join_on_source(
                aggregate(queued_df, ["source"], "min(ahead) AS queue_start"),
                self._sources,
            )
        )
        candidates_df = _join_on_source(queued_df, queue_starts_df).where("weight > 0")
        candidates_df = candidates_df.selectExpr(
            "*", f"explode(sequence(0, {self.max_epochs - 1})) AS epoch"
        ).selectExpr(
            *order_cols,
            "epoch",
            "size",
            "(epoch * source_size + ahead - queue_start + size) / weight AS finish",
        )
        scheduled_df = with_sum_before(
            candidates_df, ["finish", *order_cols], "size", "position"
        )
        return scheduled_df.where(f"position + size <= {self._budget}")

    def documents(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with its word offset in the mixture as ``position``."""
        sampled_df = (
            nest_doc_columns(self.docs, "source")
            .dropDuplicates(["key"])
            .join(self._schedule, "key")
        )
        return unnest_doc_columns(sampled_df, self.docs, "epoch", "position")

    def report(self) -> DataFrame:
        """Return each input row's ``size``, sampled ``copies`` and words (``taken``), and source size and target."""
        counts_df = self._sizes.join(
            aggregate(self._schedule, ["row_no"], "count(*) AS copies"),
            "row_no",
            "left",
        )
        return _join_on_source(
            counts_df.fillna({"copies": 0}), self.targets()
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )
