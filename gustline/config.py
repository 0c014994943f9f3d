"""Job configuration: record types, time grids, window lengths, store maintenance and training settings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

HOUR = 3_600
DAY = 86_400

#: Edge weights at or below this threshold are set to zero.
EDGE_THRESHOLD = 0.8

#: Each farm's first history file is the training set and its second is the holdout set.
TRAINING_FILE = 1
HELD_OUT_FILE = 2

_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
# Key and intermediate columns that jobs add alongside the measure columns.
_RESERVED_NAMES = frozenset(
    """age asked_at attempt batch block bucket cuts date day_no farm_id field_name file_no first_pos first_sample high
    hour i inherited issued_at known_from known_until last_seq line_id links low measurement message_id midnights
    model_id origin other_tile pos positions received_at run run_length samples seq sigma skipped slot slots step stop
    stop_pos taken tile timestamp ts turb_id turbines val writes x y""".split()
)


@dataclass(frozen=True)
class RecordType:
    """Telemetry schema for one device type.

    The order of ``measures`` defines the model's feature order. ``targets`` are the measures to
    forecast, and ``slot_seconds`` is the resampling interval. Measures are used as column names and
    must be simple identifiers; ``titles`` holds their external names, if different.
    """

    measurement: str
    measures: tuple[str, ...]
    targets: tuple[str, ...] = ()
    slot_seconds: int = 600
    titles: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in (self.measurement, *self.measures):
            if not _IDENTIFIER.fullmatch(name):
                raise ValueError(
                    f"{name!r} is not a plain name of letters, digits and underscores"
                )
        lowercase_names = {name.lower() for name in self.measures}
        if not lowercase_names or len(lowercase_names) != len(self.measures):
            raise ValueError(
                "a record type needs at least one measure, and no measure twice"
            )
        if reserved := lowercase_names & _RESERVED_NAMES:
            raise ValueError(f"these names are reserved: {sorted(reserved)}")
        if unknown := set(self.targets) - set(self.measures):
            raise ValueError(f"targets must be measures: {sorted(unknown)}")
        if self.slot_seconds < 1:
            raise ValueError("a slot must last at least one second")
        if self.titles and not len(set(self.titles)) == len(self.titles) == len(
            self.measures
        ):
            raise ValueError("every measure needs a title of its own, or none")

    @classmethod
    def titled(
        cls, measurement: str, titles: Sequence[str], targets: Sequence[str]
    ) -> RecordType:
        """Create a record type from arbitrary external names, storing them as titles and generating column names."""
        if unknown := set(targets) - set(titles):
            raise ValueError(f"targets must be measures: {sorted(unknown)}")
        measures = tuple(f"measure_{index}" for index in range(len(titles)))
        return cls(
            measurement,
            measures,
            tuple(measures[titles.index(t)] for t in targets),
            titles=tuple(titles),
        )

    @property
    def title_of(self) -> dict[str, str]:
        return dict(zip(self.measures, self.titles or self.measures))

    def every(self, slot_seconds: int) -> RecordType:
        """Return a copy with the given slot length."""
        return replace(self, slot_seconds=slot_seconds)

    def without(self, excluded: Iterable[str]) -> RecordType:
        """Return a copy without the features whose titles are in ``excluded``. Targets cannot be excluded."""
        excluded = set(excluded)
        if unknown := excluded - set(self.title_of.values()):
            raise ValueError(f"cannot discard unknown measures: {sorted(unknown)}")
        measures = tuple(
            name for name, title in self.title_of.items() if title not in excluded
        )
        return replace(
            self,
            measures=measures,
            titles=tuple(title for title in self.titles if title not in excluded),
        )


#: Wind speed, wind direction relative to the nacelle, ambient and nacelle temperature, yaw, the three
#: blade pitch angles, reactive power and active power.
TURBINE = RecordType(
    measurement="turb_ts",
    measures=(
        "wspd",
        "wdir",
        "etmp",
        "itmp",
        "ndir",
        "pab1",
        "pab2",
        "pab3",
        "prtv",
        "patv",
    ),
    targets=("patv",),
)

#: Wind speed and direction, temperature, air pressure and relative humidity, at 30-minute intervals.
WEATHER_MAST = RecordType(
    "mast_ts", ("wspd", "wdir", "etmp", "pres", "rhum"), slot_seconds=1_800
)


@dataclass(frozen=True)
class Grid:
    """A time grid of fixed-length slots, starting on a slot boundary. Times are epoch seconds."""

    start: int
    slot_seconds: int
    slots: int

    def __post_init__(self) -> None:
        if self.slots < 1 or self.slot_seconds < 1:
            raise ValueError("a grid needs at least one slot of at least one second")
        if self.start % self.slot_seconds:
            raise ValueError(
                f"start {self.start} is not a multiple of the slot length {self.slot_seconds}"
            )

    @classmethod
    def before(cls, origin: int, slot_seconds: int, slots: int) -> Grid:
        """Create the grid for the lookback window ending at ``origin``."""
        return cls(origin - slots * slot_seconds, slot_seconds, slots)

    @property
    def stop(self) -> int:
        return self.start + self.slots * self.slot_seconds


@dataclass(frozen=True)
class Windows:
    """Input window length and forecast horizon, in slots."""

    inputs: int = 144
    outputs: int = 12

    def __post_init__(self) -> None:
        if self.inputs < 1 or self.outputs < 1:
            raise ValueError("both windows need at least one slot")

    @property
    def span(self) -> int:
        """Total number of time steps in one sample."""
        return self.inputs + self.outputs


#: A one-day lookback and a two-hour forecast horizon, in ten-minute slots.
DEFAULT_WINDOWS = Windows()


@dataclass(frozen=True)
class Upkeep:
    """Compaction and retention settings that limit store size without breaking concurrent readers.

    A stream compacts its own stores every ``compact_every`` micro-batches. A tick or request may refer to a time up to
    ``lateness_seconds`` behind the stream's clock, so the stream places a retention *hold* on versions that became
    known since then. A hold expires if its stream has not run for ``lease_seconds``. Superseded directories stay on
    disk for ``grace_seconds`` so that jobs still reading them can finish.
    """

    compact_every: int = 24
    lateness_seconds: int = DAY
    lease_seconds: int = 7 * DAY
    grace_seconds: int = HOUR

    def __post_init__(self) -> None:
        if self.compact_every < 1 or min(vars(self).values()) < 0:
            raise ValueError(
                "compaction needs a positive interval, and no period can be negative"
            )


DEFAULT_MAINTENANCE = Upkeep()


@dataclass(frozen=True)
class Training:
    """Architecture and training hyperparameters for a new network.

    A per-farm model uses batches of ``batch_size`` samples. A shared model uses ``steps_per_epoch`` batches, each
    drawn equally from all farms. Early stopping triggers after ``patience`` epochs without a relative improvement in
    validation loss greater than ``min_gain``; ``None`` disables it. A run that makes little progress is
    reinitialized, up to ``restarts`` times. ``output_rates`` override the learning rate ``rate`` for the output layer's
    weights and bias, which must grow to the magnitude of the unscaled labels. If ``typical_target`` is set, those
    weights are initialized with its sign and the bias with half its value. ``precision`` is the NumPy dtype for matrix
    multiplication. Optimizer state is checkpointed every ``save_every`` epochs. The default is every epoch, unless
    epochs are too short to justify the overhead of a Spark job.
    """

    hidden_dim: int = 16
    hidden_win: int = 78
    threshold: float = EDGE_THRESHOLD
    epochs: int = 50
    patience: int | None = 5
    min_gain: float = 0.0
    batch_size: int = 32
    steps_per_epoch: int = 4
    rate: float = 0.001
    output_rates: tuple[float, float] | None = None
    typical_target: float | None = None
    validation_pct: int = 20
    restarts: int = 3
    precision: str = "float64"
    seed: int = 0
    save_every: int | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        counts = (
            self.hidden_dim,
            self.hidden_win,
            self.epochs,
            self.batch_size,
            self.steps_per_epoch,
        )
        if min(*counts, self.save_every or 1) < 1 or self.rate <= 0:
            raise ValueError("sizes, epochs, batches and rate must be positive")
        if self.patience is not None and self.patience < 1:
            raise ValueError("patience must be positive, or None to run every epoch")
        if not 0 <= self.validation_pct < 100:
            raise ValueError(
                "the validation share must be at least 0 and below 100 percent"
            )
        if self.precision not in ("float32", "float64"):
            raise ValueError("the precision must be float32 or float64")
