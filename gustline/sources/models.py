"""Model persistence and the registry that tracks which version is served."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from gustline.errors import SourceError
from gustline.functions.model import Model, Tree
from gustline.functions.sql import extend, quoted, union_all
from gustline.sources.schemas import MODEL_SCHEMA, TABLE_SCHEMAS
from gustline.sources.store import Output
from gustline.sources.tables import find_table, create_local_dataframe, read_table

_TREE_FIELDS = ("feature_nos", "thresholds", "leaves")

# Approximate bytes of tree data loaded and sent to tasks at a time.
MODEL_GROUP_BYTES = 64 << 20
_BYTES_PER_LEAF = 20


def model_to_dataframe(spark: SparkSession, model: Model) -> DataFrame:
    """Serialize a model to a single-row DataFrame."""
    trees = [
        {field: getattr(tree, field) for field in _TREE_FIELDS} for tree in model.trees
    ]
    row = (model.name, model.feature_names, model.intercept, model.weights, trees)
    return create_local_dataframe(spark, [row], MODEL_SCHEMA)


def models_from_rows(df: DataFrame) -> list[Model]:
    """Deserialize each row of a model table into a `Model`."""
    table = df.toArrow()
    models = []
    for row, trees in zip(table.drop_columns("trees").to_pylist(), table["trees"]):
        if not row["feature_names"]:
            raise SourceError(f"The model {row['model_name']} has no feature list")
        models.append(
            Model(
                name=row["model_name"],
                feature_names=tuple(row["feature_names"]),
                intercept=row["intercept"],
                weights=tuple(row["weights"]),
                trees=tuple(
                    Tree(*(tree[field].values.to_numpy() for field in _TREE_FIELDS))
                    for tree in trees
                ),
                version_no=row.get("version_no"),
            )
        )
    return models


def save_model(out: Output, name: str, model: Model) -> Model:
    """Save the model as the latest version of `models/<name>` and return the reloaded model."""
    return models_from_rows(
        out.publish(f"models/{name}", model_to_dataframe(out.spark, model))
    )[0]


def load_model(out: Output, name: str) -> Model:
    """Load the latest version of `models/<name>`."""
    return models_from_rows(out.table(f"models/{name}", MODEL_SCHEMA).read())[0]


class ModelRegistry:
    """A registry of model versions. The highest version marked as champion is served.

    The registry starts from the read-only input table `model_registry`. The first write copies it
    to the output directory, and every job sharing that directory uses the copy from then on.
    """

    def __init__(self, data_dir: str, out: Output):
        self._spark = out.spark
        self._data_dir = data_dir
        self._copy = out.table(
            "model_registry", f"{TABLE_SCHEMAS['model_registry']}, run_key string"
        )
        self.runs = out.table(
            "registered_runs",
            "run_id bigint, version_no bigint, model_name string, val_r2 double, val_smape double",
        )

    def exists(self) -> bool:
        source = find_table(self._spark, self._data_dir, "model_registry")
        return source is not None or self._copy.exists()

    def read(self) -> DataFrame:
        if self._copy.exists():
            return self._copy.read()
        input_df = read_table(self._spark, self._data_dir, "model_registry")
        return extend(input_df, run_key="string(NULL)")

    def model_groups(self, max_bytes: int = MODEL_GROUP_BYTES) -> Iterator[list[Model]]:
        """Yield all models in version order, lazily loading them in groups of about `max_bytes`."""
        versions = self.read()
        size_expr = f"aggregate(trees, 65536L, (n, tree) -> n + {_BYTES_PER_LEAF} * size(tree.leaves))"
        groups, group_bytes = [[]], 0
        for version_no, model_bytes in sorted(
            versions.selectExpr("version_no", size_expr).collect()
        ):
            if groups[-1] and group_bytes + model_bytes > max_bytes:
                groups, group_bytes = [*groups, []], 0
            groups[-1].append(version_no)
            group_bytes += model_bytes
        for group in groups:
            yield models_from_rows(
                versions.filter(col("version_no").isin(group)).orderBy("version_no")
            )

    def find_champion(self) -> Model | None:
        champion_df = (
            self.read().filter("is_champion").orderBy(desc("version_no")).limit(1)
        )
        return next(iter(models_from_rows(champion_df)), None)

    def champion(self) -> Model:
        champion = self.find_champion()
        if champion is None:
            raise SourceError("The model registry has no champion")
        return champion

    def newest_version_no(self) -> int:
        """Return the highest version number with a stored model, or 0 if there is none."""
        return _highest_version_no(self.read()) if self.exists() else 0

    def next_version_no(self) -> int:
        """Return the next version number after all stored models and registered runs."""
        max_run_version = (
            _highest_version_no(self.runs.read()) if self.runs.exists() else 0
        )
        return max(self.newest_version_no(), max_run_version) + 1

    def register(self, model: Model, run_key: str) -> int:
        """Register the model as a new version without promoting it. Idempotent per `run_key`."""
        if self._copy.exists():
            run_versions = self._copy.read().filter(f"run_key = {quoted(run_key)}")
            if existing := run_versions.select("version_no").first():
                return existing.version_no
        version_no = self.next_version_no()
        entry = extend(
            model_to_dataframe(self._spark, model),
            version_no=f"{version_no}L",
            is_champion="false",
            registered_at=f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'",
            run_key=quoted(run_key),
        )
        self._copy.publish(union_all(self.read(), entry) if self.exists() else entry)
        return version_no

    def numbered(self, runs: DataFrame) -> DataFrame:
        """Add `version_no` to (run_id, best_model, val_r2) rows, with null for unregistered runs.

        Run IDs from different tables may collide, so the join also matches on the score.
        """
        if not self.runs.exists():
            return extend(runs, version_no="bigint(NULL)")
        join_condition = "a.run_id = b.run_id AND best_model = model_name AND abs(a.val_r2 - b.val_r2) < 1e-9"
        joined = runs.alias("a").join(
            self.runs.read().alias("b"), expr(join_condition), "left"
        )
        return joined.select("a.*", "version_no")

    def record_run(self, run_id: int, version_no: int, model_card: dict) -> None:
        """Record the version assigned to a training run's best model, unless already recorded."""
        run = (
            run_id,
            version_no,
            model_card["model_name"],
            model_card["val_r2"],
            model_card["val_smape"],
        )
        entry = create_local_dataframe(self._spark, [run], self.runs.schema)
        version_lookup = self.numbered(
            entry.selectExpr("run_id", "model_name AS best_model", "val_r2")
        )
        if version_lookup.first().version_no is None:
            self.runs.append(entry)

    def make_copy(self) -> None:
        """Copy the registry to the output directory if it is not already there."""
        if not self._copy.exists():
            self._copy.publish(self.read())

    def promote(self, version_no: int) -> None:
        """Make the given version the only champion. Pass an older version to roll back."""
        versions = self.read()
        if versions.filter(f"version_no = {version_no:d}").isEmpty():
            raise SourceError(f"The model registry has no version {version_no}")
        self._copy.publish(extend(versions, is_champion=f"version_no = {version_no:d}"))


def _highest_version_no(versions: DataFrame) -> int:
    latest_row = versions.select("version_no").orderBy(desc("version_no")).first()
    return 0 if latest_row is None else latest_row.version_no
