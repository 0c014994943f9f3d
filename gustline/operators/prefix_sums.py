"""Global running sums and ranks that avoid the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gustline.runtime import aggregate, create_local_df
from gustline.sources.workspace import materialize


def _partition_prefix_sums(
    name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(1, np.int64)
    for batch in batches:
        sums = np.cumsum(np.append(sums[-1], batch["summand"].to_numpy()))
        yield batch.append_column(name, pa.array(sums[:-1]))


def with_sum_before(
    rows: DataFrame,
    order: Sequence[str | Column],
    value: str,
    name: str,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add column ``name``, the exclusive prefix sum of the integer expression ``value`` in ``order``.

    Uses a two-level prefix scan. Tasks compute sums within range partitions, ``keep`` materializes the result, and
    only one total per partition is collected to the driver.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = partitioned.selectExpr(
        "*", "spark_partition_id() AS range_no", f"bigint({value}) AS summand"
    )
    schema = StructType(
        partitioned.schema.fields + StructType.fromDDL(f"{name} bigint").fields
    )
    local_sums = keep(
        partitioned.mapInArrow(partial(_partition_prefix_sums, name), schema)
    )
    totals = dict(sorted(aggregate(local_sums, ["range_no"], "sum(summand)").collect()))
    offsets = [
        {"range_no": range_no, "carry": offset}
        for range_no, offset in zip(totals, accumulate(totals.values(), initial=0))
    ]
    offsets = F.broadcast(
        create_local_df(rows.sparkSession, offsets, "range_no int, carry bigint")
    )
    return local_sums.join(offsets, "range_no").selectExpr(
        *rows.columns, f"{name} + carry AS {name}"
    )
