"""Settings, field rules and the feature specification.

Every section is a frozen dataclass that is validated on construction, so an invalid settings file
fails before any data is read. A file only needs to specify overrides of the defaults.
"""

import dataclasses
import hashlib
import json
import re
import types
import typing
from dataclasses import dataclass
from pathlib import Path

from gustline.columns import INPUT_COLUMNS, SCENARIO_KEY
from gustline.errors import SettingsError

AGGREGATIONS = ("sum", "mean", "max", "min")
COMPRESSIONS = ("snappy", "zstd", "gzip", "lz4", "none")

# Stored trees have all 2**depth leaves, so the depth bounds the size of a model.
MAX_TREE_DEPTH = 14


def _require(condition: object, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _require_names(*names: str) -> None:
    """Check that column names are plain identifiers, since they are interpolated into SQL."""
    for name in names:
        _require(
            re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name),
            f"Not a column name: {name!r}",
        )


def _require_positive(section: object, *names: str) -> None:
    for name in names:
        _require(getattr(section, name) > 0, f"{name} must be positive")


def require_aggregation(aggregation: str) -> None:
    """Raise SettingsError unless `aggregation` is a supported aggregation of per-turbine values."""
    _require(
        aggregation in AGGREGATIONS,
        f"Unsupported aggregation {aggregation!r}; choose from {AGGREGATIONS}",
    )


@dataclass(frozen=True, kw_only=True)
class Limits:
    """The valid range of a column. Both bounds are optional, and inclusive by default."""

    name: str
    min: float | None = None
    max: float | None = None
    exclusive_min: bool = False

    def __post_init__(self):
        _require_names(self.name)
        if self.min is not None and self.max is not None:
            _require(self.min <= self.max, f"{self.name}: min lies above max")


@dataclass(frozen=True, kw_only=True)
class RawColumn(Limits):
    """A value column of the nested export: a scalar, or an array with one element per turbine."""

    dtype: str
    required: bool = True
    allow_nan: bool = False
    allow_inf: bool = False

    @property
    def is_array(self) -> bool:
        return self.dtype.startswith("array")


@dataclass(frozen=True, kw_only=True)
class Field(Limits):
    """A measure in the scenario table and its raw source column.

    An array source is reduced with `aggregation`, or to its length if `length` is set.
    """

    source: str
    dtype: str
    aggregation: str | None = None
    length: bool = False
    nullable: bool = False

    def __post_init__(self):
        super().__post_init__()
        _require_names(self.source)
        _require(
            self.dtype in ("double", "bigint"),
            f"{self.name}: dtype must be double or bigint",
        )
        if self.aggregation is not None:
            require_aggregation(self.aggregation)
            _require(
                not self.length, f"{self.name}: choose either aggregation or length"
            )

    @property
    def from_array(self) -> bool:
        return self.length or self.aggregation is not None


@dataclass(frozen=True)
class Landing:
    attempts: int = 3
    pause_seconds: float = 2.0

    def __post_init__(self):
        _require_positive(self, "attempts")


@dataclass(frozen=True)
class RawAudit:
    layout_pattern: str = "^Layout"
    min_layouts: int = 1
    min_bytes: int = 0
    sampled_layouts: int = 10
    # Physically valid ranges. Units, in order: m/s, degrees, fraction, watts, m/s, degrees.
    columns: tuple[RawColumn, ...] = (
        RawColumn(name="wind_speed", dtype="float", min=0.0, max=50.0),
        RawColumn(name="wind_direction", dtype="float", min=0.0, max=360.0),
        RawColumn(name="turbulence_intensity", dtype="float", min=0.0, max=1.0),
        RawColumn(name="turbine_power", dtype="array<float>", min=0.0),
        RawColumn(name="turbine_wind_speed", dtype="array<float>", min=0.0, max=50.0),
        RawColumn(name="yaw_angles", dtype="array<float>", min=-180.0, max=180.0),
    )

    def __post_init__(self):
        _require(self.columns, "The raw audit needs at least one column")

    @property
    def column_types(self) -> dict[str, str]:
        return {column.name: column.dtype for column in self.columns}


@dataclass(frozen=True)
class Extraction:
    development_mode: bool = False
    max_layouts: int = 10
    primary_key: tuple[str, ...] = SCENARIO_KEY
    partition_key: str | None = "layout_id"
    compression: str = "snappy"
    fields: tuple[Field, ...] = (
        Field(
            name="wind_speed", source="wind_speed", dtype="double", min=0.0, max=50.0
        ),
        Field(
            name="wind_direction",
            source="wind_direction",
            dtype="double",
            min=0.0,
            max=360.0,
        ),
        Field(
            name="turbulence_intensity",
            source="turbulence_intensity",
            dtype="double",
            min=0.0,
            max=1.0,
        ),
        Field(
            name="num_turbines",
            source="turbine_power",
            dtype="bigint",
            length=True,
            min=1.0,
        ),
        Field(
            name="total_power",
            source="turbine_power",
            dtype="double",
            aggregation="sum",
            min=0.0,
        ),
    )

    def __post_init__(self):
        _require_positive(self, "max_layouts")
        _require(self.fields, "Extraction needs at least one field")
        _require(len(set(self.measures)) == len(self.fields), "Field names must differ")
        _require(self.primary_key, "The primary key needs a column")
        _require(
            {*self.primary_key} <= {*SCENARIO_KEY, *self.measures},
            "Unknown column in the primary key",
        )
        _require(
            self.partition_key in (*SCENARIO_KEY, None),
            f"The partition key must be one of {SCENARIO_KEY}",
        )
        _require(
            self.compression in COMPRESSIONS,
            f"compression must be one of {COMPRESSIONS}",
        )

    @property
    def layout_limit(self) -> int | None:
        return self.max_layouts if self.development_mode else None

    @property
    def sources(self) -> tuple[str, ...]:
        """The distinct raw columns that the measures are derived from."""
        return tuple(dict.fromkeys(field.source for field in self.fields))

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)


@dataclass(frozen=True)
class TableAudit:
    min_rows: int = 1
    max_missing_share: float = 0.05

    def __post_init__(self):
        _require_positive(self, "min_rows")


@dataclass(frozen=True)
class Split:
    """Train and validation split boundaries, as cumulative fractions of the shuffled layouts."""

    seed: int = 42
    train_end: float = 0.7
    validation_end: float = 0.85

    def __post_init__(self):
        _require(
            0 < self.train_end <= self.validation_end <= 1,
            "Split ends must rise within 0..1",
        )


@dataclass(frozen=True)
class Similarity:
    """Settings for sampling the splits and comparing their distributions."""

    seed: int = 42
    sample_rows: int = 10_000
    alpha: float = 0.01

    def __post_init__(self):
        _require_positive(self, "sample_rows", "alpha")


@dataclass(frozen=True)
class FeatureSpec:
    target: str = "total_power"
    identifiers: tuple[str, ...] = SCENARIO_KEY
    numerical: tuple[str, ...] = INPUT_COLUMNS
    derived: tuple[str, ...] = (
        "wind_direction_sin",
        "wind_direction_cos",
        "wind_speed_squared",
        "wind_speed_cubed",
        "wake_adjusted_wind",
    )

    def __post_init__(self):
        columns = (self.target, *self.identifiers, *self.names)
        _require_names(*columns)
        _require(self.numerical, "The feature specification needs a numerical feature")
        _require(
            len(set(columns)) == len(columns),
            "The feature specification repeats a name",
        )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in the order used for training."""
        return (*self.numerical, *self.derived)

    @property
    def measures(self) -> tuple[str, ...]:
        """The stored numeric columns that the features and label are derived from."""
        return (*self.numerical, self.target)

    @property
    def profiled(self) -> tuple[str, ...]:
        """The columns to profile: all features and the target."""
        return (*self.names, self.target)


@dataclass(frozen=True)
class Gate:
    min_feature_std: float = 0.0001
    min_target_std: float = 0.01
    may_be_constant: tuple[str, ...] = ("num_turbines",)


@dataclass(frozen=True)
class Forest:
    trees: int = 200
    depth: int = 10
    min_split_rows: int = 5
    bins: int = 32

    def __post_init__(self):
        _require_positive(self, "trees", "depth", "min_split_rows", "bins")
        _require(self.depth <= MAX_TREE_DEPTH, f"depth may be at most {MAX_TREE_DEPTH}")


@dataclass(frozen=True)
class Boosting:
    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1
    bins: int = 128

    def __post_init__(self):
        _require_positive(self, "trees", "depth", "learning_rate", "bins")
        _require(self.depth <= MAX_TREE_DEPTH, f"depth may be at most {MAX_TREE_DEPTH}")


@dataclass(frozen=True)
class Training:
    """Training settings. Spark ML samples per task, so `tasks` affects the trees just as `seed` does.

    Small datasets use fewer tasks and very large ones use more, regardless of cluster size.
    """

    seed: int = 42
    tasks: int = 8
    forest: Forest = Forest()
    boosting: Boosting = Boosting()

    def __post_init__(self):
        _require_positive(self, "tasks")


@dataclass(frozen=True)
class Promotion:
    """Thresholds that a model must meet on the validation split to be registered."""

    min_r2: float = 0.85
    max_smape: float = 20.0
    max_overfit_gap: float = 0.1


@dataclass(frozen=True)
class Serving:
    max_batch: int = 500
    inputs: tuple[Limits, ...] = (
        Limits(name="wind_speed", min=0.0),
        Limits(name="wind_direction", min=0.0, max=360.0),
        Limits(name="turbulence_intensity", min=0.0, max=1.0),
        Limits(name="num_turbines", min=0.0, exclusive_min=True),
    )

    def __post_init__(self):
        _require_positive(self, "max_batch")
        names = tuple(limits.name for limits in self.inputs)
        _require(
            names == INPUT_COLUMNS,
            f"Serving needs limits for exactly {INPUT_COLUMNS}, in this order",
        )


@dataclass(frozen=True)
class Monitor:
    window_rows: int = 10_000
    min_rows: int = 50
    alpha: float = 0.05
    max_shift_pct: float = 20.0

    def __post_init__(self):
        _require_positive(self, "window_rows", "alpha")


@dataclass(frozen=True)
class Streaming:
    """With a trigger `interval` a stream keeps running; otherwise it processes available data and stops."""

    interval: str | None = None
    files_per_batch: int = 10_000

    def __post_init__(self):
        _require_positive(self, "files_per_batch")


@dataclass(frozen=True)
class Settings:
    """Top-level settings. In `strict` mode, jobs fail on invalid data instead of quarantining it."""

    strict: bool = False
    landing: Landing = Landing()
    raw_audit: RawAudit = RawAudit()
    extraction: Extraction = Extraction()
    table_audit: TableAudit = TableAudit()
    split: Split = Split()
    similarity: Similarity = Similarity()
    features: FeatureSpec = FeatureSpec()
    gate: Gate = Gate()
    training: Training = Training()
    promotion: Promotion = Promotion()
    serving: Serving = Serving()
    monitor: Monitor = Monitor()
    streaming: Streaming = Streaming()


DEFAULTS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Read a JSON or YAML settings file. YAML requires PyYAML."""
    path = Path(path)
    if not path.is_file():
        raise SettingsError(f"Settings file not found: {path}")
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return parse_settings(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise SettingsError(
            "Reading YAML settings needs PyYAML; JSON works without"
        ) from error
    return parse_settings(yaml.safe_load(text) or {})


def parse_settings(values: dict) -> Settings:
    """Build settings from nested dicts and lists, rejecting unknown keys and invalid types."""
    return _convert(values, Settings, "settings")


def _convert(value: object, target_type: type, key_path: str) -> object:
    if isinstance(target_type, types.UnionType):
        return (
            None
            if value is None
            else _convert(value, typing.get_args(target_type)[0], key_path)
        )
    if dataclasses.is_dataclass(target_type):
        return _parse_section(value, target_type, key_path)
    if typing.get_origin(target_type) is tuple:
        _require(isinstance(value, list | tuple), f"{key_path} must be a list")
        item_type = typing.get_args(target_type)[0]
        return tuple(
            _convert(item, item_type, f"{key_path}[{i}]")
            for i, item in enumerate(value)
        )
    allowed_types = (int, float) if target_type is float else (target_type,)
    _require(
        type(value) in allowed_types,
        f"{key_path} must be of type {target_type.__name__}",
    )
    return target_type(value)


def _parse_section(values: object, section_cls: type, key_path: str) -> object:
    _require(isinstance(values, dict), f"{key_path} must be a mapping")
    fields = {field.name: field for field in dataclasses.fields(section_cls)}
    required_keys = {
        name for name, field in fields.items() if field.default is dataclasses.MISSING
    }
    unknown_keys = sorted(values.keys() - fields.keys())
    missing_keys = sorted(required_keys - values.keys())
    _require(not unknown_keys, f"{key_path} has unknown keys {unknown_keys}")
    _require(not missing_keys, f"{key_path} lacks the keys {missing_keys}")
    return section_cls(
        **{k: _convert(v, fields[k].type, f"{key_path}.{k}") for k, v in values.items()}
    )


def digest(*parts: object) -> str:
    """Return a deterministic 32-character MD5 hex digest of the given settings or values."""
    serialized = json.dumps(parts, default=dataclasses.asdict, sort_keys=True)
    return hashlib.md5(serialized.encode(), usedforsecurity=False).hexdigest()
