"""Text scoring by log probability under a causal self-attention model trained on the corpus itself.

Texts are tokenized once, into a table partitioned by training round. Subword counts over all training texts
determine the model's classes. The model is then trained for one epoch over *all* training texts with local SGD
(Stich, 2019): each round's texts are split into shards (*lanes*) of bounded size, a task runs many Adam steps on each
shard, and Spark averages the weight updates. More text means more shards and so more steps, and no text is collected
to the driver. Rounds and shards are assigned by hash, so the model is independent of partitioning, up to rounding.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gustline.llm.arrays import to_binary_array, flatten_binary_array
from gustline.llm.attention import Architecture, AttentionModel
from gustline.llm.frames import map_batches, one_by_one, row_key, stage, vector_sum
from gustline.llm.subwords import SubwordTokenizer
from gustline.llm.words import Words
from gustline.model.network import Adam
from gustline.runtime import aggregate

_WARM_UP_STEPS = 8


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for local SGD.

    Each of the ``rounds`` has at least ``min_lanes`` shards, and more if needed to limit each to about
    ``lane_subwords`` subwords. A shard is processed in ``lane_steps`` steps, or fewer if a step would have fewer than
    ``min_windows`` windows. The learning ``rate`` decays linearly towards 0 over all rounds.
    """

    rounds: int = 8
    min_lanes: int = 2
    lane_subwords: int = 1 << 21
    lane_steps: int = 128
    min_windows: int = 4
    rate: float = 0.04
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.rounds,
                self.min_lanes,
                self.lane_subwords,
                self.lane_steps,
                self.min_windows,
            )
            < 1
        ):
            raise ValueError("all counts of a schedule must be positive")


def _tokenize(subwords: SubwordTokenizer, batch: pa.RecordBatch) -> dict:
    return {
        "ids": to_binary_array(
            *subwords.encode(Words(pc.ascii_lower(batch["text"])).spaced())
        )
    }


def _count_subwords(size: int, dtype: np.dtype, batch: pa.RecordBatch) -> np.ndarray:
    return np.append(
        np.bincount(flatten_binary_array(batch["ids"], dtype)[0], minlength=size),
        len(batch),
    )


def _compute_shard_update(
    model: AttentionModel,
    schedule: TrainingSchedule,
    round_no: int,
    dtype: np.dtype,
    lane: pa.RecordBatch,
) -> np.ndarray:
    """Train one pass over a shard. Return the weight delta scaled by the prediction count, followed by that count."""
    windows = model.windows(*flatten_binary_array(lane["texts"].flatten(), dtype))
    shuffled_indices = np.random.default_rng(schedule.seed).permutation(
        len(windows.inputs)
    )
    n_steps = min(
        math.ceil(len(shuffled_indices) / schedule.min_windows), schedule.lane_steps
    )
    optimizer = Adam.starting_at(model.weights.astype(float))
    for step, batch in enumerate(
        map(windows.pick, np.array_split(shuffled_indices, n_steps))
    ):
        gradient = replace(
            model, weights=optimizer.weights.astype(np.float32)
        ).loss_gradient(batch)
        lr_decay = 1 - (round_no + step / n_steps) / schedule.rounds
        optimizer.step(
            gradient / batch.real.sum(),
            schedule.rate * lr_decay * min((step + 1) / _WARM_UP_STEPS, 1),
        )
    return np.append(optimizer.weights - model.weights, 1) * windows.real.sum()


def _train_model(
    train_df: DataFrame,
    subwords: SubwordTokenizer,
    architecture: Architecture,
    schedule: TrainingSchedule,
) -> AttentionModel:
    counts = vector_sum(
        train_df.select("ids"),
        subwords.size + 1,
        partial(_count_subwords, subwords.size, subwords.dtype),
    )
    rng = np.random.default_rng(schedule.seed)
    n_shards = counts.sum() / schedule.rounds / schedule.lane_subwords
    model = AttentionModel.untrained(
        architecture, counts, np.append(subwords.opens_word, True), rng
    )
    shard_expr = f"pmod(draw, {max(math.ceil(n_shards), schedule.min_lanes)}) AS lane"
    # collect_set deduplicates, so a heavily repeated row cannot inflate its shard.
    collect_expr = "sort_array(collect_set(struct(draw, ids))).ids AS texts"
    for round_no in range(schedule.rounds if counts.any() else 0):
        compute_update = partial(
            _compute_shard_update, model, schedule, round_no, subwords.dtype
        )
        shards_df = aggregate(
            train_df.where(f"round_no = {round_no}"), [shard_expr], collect_expr
        )
        update_sum = vector_sum(
            shards_df, len(model.weights) + 1, compute_update, one_by_one
        )
        model = replace(
            model,
            weights=(model.weights + update_sum[:-1] / max(update_sum[-1], 1)).astype(
                np.float32
            ),
        )
    return model


def _score_batch(model: AttentionModel, dtype: np.dtype, batch: pa.RecordBatch) -> dict:
    ids, offsets = flatten_binary_array(batch["ids"], dtype)
    windows = model.windows(ids, offsets)
    log_probs = np.bincount(
        windows.text_of, model.log_probabilities(windows).sum(axis=1)
    )
    return {"n_subwords": np.diff(offsets) + 1, "score": log_probs / np.log(10)}


def attention_scores(
    docs: DataFrame,
    subwords: SubwordTokenizer,
    train_where: str = "true",
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_subwords`` and ``score`` (log10 probability) for each row of ``docs``.

    The model is trained on rows matching the SQL predicate ``train_where``; if none match, all subwords are equally
    likely. Each text is split into words, with ASCII letters lowercased and a space before each word, followed by an
    end-of-text token that is also scored. A null or empty text consists of that token alone. Duplicate rows are each
    scored and counted, but trained on only once. Other columns are dropped.
    """
    keyed_df = docs.selectExpr(
        f"{row_key('text')} AS key",
        "doc_id",
        "string(text) AS text",
        f"{train_where} AS trains",
    )
    keyed_df = keyed_df.selectExpr(
        "* EXCEPT (trains)",
        f"xxhash64(key, {schedule.seed}) AS draw",
        f"if(trains, pmod(hash(draw), {schedule.rounds}), -1) AS round_no",
    )
    tokenize = partial(_tokenize, subwords.per_worker(docs.sparkSession))
    tokens_df = stage(
        map_batches(
            keyed_df,
            tokenize,
            "ids binary",
            carry=["key", "doc_id", "draw", "round_no"],
        ),
        "round_no",
    )
    score_batch = partial(
        _score_batch,
        _train_model(
            tokens_df.where("round_no >= 0"), subwords, architecture, schedule
        ),
        subwords.dtype,
    )
    return map_batches(
        tokens_df.drop("draw", "round_no"),
        score_batch,
        "n_subwords bigint, score double",
        carry=["key", "doc_id"],
    )
