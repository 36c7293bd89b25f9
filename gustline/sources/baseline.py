"""The drift monitoring baseline: training rows and their predictions."""

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import MONITORED_COLUMNS
from gustline.functions.sql import comma_join
from gustline.settings import DEFAULTS
from gustline.sources.store import Output, Table
from gustline.sources.tables import FORMATS, read_as_stored, require_table


def baseline_table(out: Output) -> Table:
    """Return the job's baseline output table, stored as CSV with a header."""
    schema = comma_join(
        ["row_id bigint", *(f"{name} double" for name in MONITORED_COLUMNS)]
    )
    file_format, options = FORMATS["csv"]
    return out.table("drift_baseline", schema, format=file_format, options=options)


def read_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the latest baseline built in `out_dir` or, failing that, in `data_dir`.

    Falls back to the `drift_baseline` input table. A baseline may contain any subset of the
    monitored columns, so its columns are kept as stored.
    """
    for directory in filter(None, (out_dir, data_dir)):
        if (table := baseline_table(Output(spark, directory))).exists():
            return table.read()
    source = require_table(spark, data_dir, "drift_baseline")
    if source.format != "csv":
        return read_as_stored(spark, data_dir, "drift_baseline", DEFAULTS)
    header = spark.read.csv(source.path, **source.options).columns
    schema = comma_join(
        f"`{name}` {'double' if name in MONITORED_COLUMNS else 'string'}"
        for name in header
    )
    return spark.read.csv(source.path, schema, **source.options)
