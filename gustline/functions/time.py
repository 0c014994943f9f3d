"""Timestamp, time bucket and ISO 8601 helpers. All use epoch arithmetic and are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from gustline.config import DAY
from gustline.functions.numbers import full_match

type Time = int | str | datetime

#: A half-open interval [start, stop) in epoch seconds.
type Span = tuple[int, int]

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

#: The start of year 1 and the end of year 9999, in epoch seconds.
BEGINNING, END = -62_135_596_800, 253_402_300_800

_MAX_FILTER_TERMS = 32

# YYYY-MM-DDTHH:MM:SS from year 1 onward, with no time zone or fractional seconds.
ISO_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def epoch_seconds(time: Time, *, exact: bool = False) -> int:
    """Convert epoch seconds, an ISO string or a datetime to integer epoch seconds. Naive times are treated as UTC.

    Fractional seconds are dropped, or raise ``ValueError`` if ``exact`` is set.
    """
    if isinstance(time, int):
        return time
    dt = datetime.fromisoformat(time) if isinstance(time, str) else time
    seconds, fraction = divmod(
        dt.replace(tzinfo=dt.tzinfo or UTC) - EPOCH, timedelta(seconds=1)
    )
    if exact and fraction:
        raise ValueError(f"{time} is not a whole second")
    return seconds


def in_range(time: str, start: int, stop: int) -> str:
    """Build a ``start <= time < stop`` predicate that can be pushed down to the Parquet scan."""
    return (
        f"({time} >= timestamp_seconds({start}) AND {time} < timestamp_seconds({stop}))"
    )


def merge_spans(spans: Iterable[Span], max_spans: int | None = None) -> list[Span]:
    """Merge ``spans`` into sorted, disjoint intervals, closing the smallest gaps until at most ``max_spans`` remain."""
    starts, stops = [], []
    for start, stop in sorted(span for span in spans if span[0] < span[1]):
        if stops and start <= stops[-1]:
            stops[-1] = max(stops[-1], stop)
        else:
            starts.append(start)
            stops.append(stop)
    gaps_by_width = sorted(
        range(1, len(starts)), key=lambda i: stops[i - 1] - starts[i]
    )
    split_indices = sorted(gaps_by_width[: max_spans and max_spans - 1])
    return list(
        zip(
            starts[:1] + [starts[i] for i in split_indices],
            [stops[i - 1] for i in split_indices] + stops[-1:],
        )
    )


def coarse_span_filter(time: str, spans: Sequence[Span]) -> str:
    """Build a predicate covering ``spans`` that is small enough for Parquet pushdown. It may also match other times."""
    return f"({' OR '.join(in_range(time, *span) for span in merge_spans(spans, _MAX_FILTER_TERMS)) or 'false'})"


def bucket_index(time: str, seconds: int) -> str:
    """Return the index of the bucket containing ``time``, counted from the epoch."""
    return f"floor(unix_seconds({time}) / {seconds})"


def ceil_bucket_index(time: str, seconds: int) -> str:
    """Return the index of the first bucket that starts at or after ``time``."""
    return (
        f"({bucket_index(f'timestamp_micros(unix_micros({time}) - 1)', seconds)} + 1)"
    )


def bucket_start(bucket: str, seconds: int) -> str:
    """Return the start timestamp of the bucket with the given index."""
    return f"timestamp_seconds(bigint({bucket}) * {seconds})"


def floor_time(time: str, seconds: int) -> str:
    """Return the start of the bucket containing ``time``."""
    return bucket_start(bucket_index(time, seconds), seconds)


def bucket_end(time: str, seconds: int) -> str:
    """Return the exclusive end of the bucket containing ``time``."""
    return bucket_start(f"{bucket_index(time, seconds)} + 1", seconds)


def utc_date(time: str) -> str:
    return f"date_from_unix_date(int({bucket_index(time, DAY)}))"


def parse_iso(text: str) -> str:
    """Parse an ISO string as UTC. Return null unless it matches ``ISO_TIME`` exactly and is a valid timestamp."""
    return f"try_cast(if({full_match(text, ISO_TIME)}, concat({text}, 'Z'), NULL) AS timestamp)"


def format_iso(time: str) -> str:
    """Format ``time`` as an ISO string in UTC, with no time zone or fractional seconds."""
    timestamp_ntz = f"timestampadd(SECOND, unix_seconds({time}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return f"replace(string({timestamp_ntz}), ' ', 'T')"
