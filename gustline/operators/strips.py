"""Series segments (strips): a bounded range of one turbine's series in a single row, with an array per measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.config import RecordType
from gustline.runtime import aggregate


def pack_segments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pack rows with consecutive ``pos`` values into one row per ``keys``, with ``first_pos`` and an array per column.

    ``keys`` must bound the group size, for example by identifying a day or a look-back.
    """
    packed = aggregate(
        df,
        keys,
        f"sort_array(collect_list(struct(pos, {', '.join(columns)}))) AS packed",
    )
    arrays = [f"packed.{name} AS {name}" for name in columns]
    return packed.selectExpr(
        "* EXCEPT (packed)", "bigint(packed[0].pos) AS first_pos", *arrays
    )


def matrix_sql(columns: Sequence[str]) -> str:
    """Build SQL that zips equal-length array columns into a matrix with one inner array per position."""
    elements = ", ".join(f"line.{name}" for name in columns)
    return f"transform(arrays_zip({', '.join(columns)}), line -> array({elements}))"


def labels(record: RecordType) -> str:
    """Build SQL for the target values: a flat array for a single target, or a matrix for multiple targets."""
    return record.targets[0] if len(record.targets) == 1 else matrix_sql(record.targets)
