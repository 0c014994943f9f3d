"""Aggregate expressions for versioned rows: last-write-wins resolution and change detection."""

from collections.abc import Iterable, Sequence


def newest(value: str, version_columns: Sequence[str], condition: str = "true") -> str:
    """Return ``value`` from the latest row in each group that satisfies ``condition``.

    ``version_columns`` are in descending priority. A row with a non-null first column outranks every row
    where it is null, and so on; at equal priority the highest version wins. Comparing individual
    columns rather than a struct keeps this a hash aggregate with map-side combining.
    """
    version, *fallbacks = version_columns
    version = f"if({condition}, {version}, NULL)"
    latest = f"max_by({value}, {version})"
    return (
        f"if(max({version}) IS NULL, {newest(value, fallbacks, condition)}, {latest})"
        if fallbacks
        else latest
    )


def fingerprint(columns: Iterable[str]) -> str:
    """Build an order-independent checksum aggregate that detects changes to any row in a group."""
    # xxhash64 skips nulls, so the isnull flags are needed to detect a value moving to an adjacent null column.
    row_hash = f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"
    return f"concat_ws('-', hex(count(*)), hex(bit_xor({row_hash})), hex(sum({row_hash} & {2**24 - 1})))"
