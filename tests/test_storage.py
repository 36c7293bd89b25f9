from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from gustline.errors import SettingsError, SourceError
from gustline.plans.monitoring import parse_log_lines
from gustline.plans.scenario_store import extract_scenarios
from gustline.session import scoped_conf, run_concurrently
from gustline.sources.log_files import read_numbered_lines
from gustline.sources.scratch import Workspace, get_checkpoint_dir
from gustline.sources.store import Output
from gustline.sources.tables import create_local_dataframe, read_table
from tests.odd_tables import LAYOUTS
from tests.support import INF, assert_same_table

SCHEMA = "layout_id string, scenario_id string"


@pytest.fixture
def table(out):
    return out.table("t", SCHEMA, partition_by="layout_id", sort_by=("scenario_id",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_dataframe(
        spark, [tuple(pair) for pair in pairs], SCHEMA
    )


def content(table) -> list[str]:
    return sorted("".join(row) for row in table.read().collect())


def test_publish_append_replace_and_compact_apply_in_order(table, rows):
    table.publish(rows("a1", "a2", "b1"))
    table.append(rows("a3", "c1"))
    assert content(table) == ["a1", "a2", "a3", "b1", "c1"]
    table.replace(rows("a9", "d1"), by=["layout_id"])
    table.append(rows())
    assert content(table) == ["a9", "b1", "c1", "d1"]
    table.compact()
    assert (len(table.versions()), len(table.superseded())) == (1, 4)
    assert content(table) == ["a9", "b1", "c1", "d1"]
    table.publish(rows())
    table.append(rows())
    assert content(table) == []


def test_failed_write_leaves_table_unchanged(table, rows):
    table.publish(rows("a1"))
    with pytest.raises(PySparkException):
        table.publish(rows("b1").filter("raise_error('lost') IS NULL"))
    assert content(table) == ["a1"]


def test_write_without_success_marker_is_ignored(table, rows):
    table.publish(rows("a1"))
    table.replace(rows("a2"), by=["layout_id"])
    Path(table.path, table.versions()[-1], "_SUCCESS").unlink()
    assert content(table) == ["a1"]
    table.append(rows("a3"))
    assert content(table) == ["a1", "a3"]


def test_edge_case_partition_values_round_trip(table, rows):
    table.publish(rows(*((name, "1") for name in LAYOUTS)))
    table.replace(rows(*((name, "2") for name in LAYOUTS[::2])), by=["layout_id"])
    assert content(table) == sorted(
        name + "21"[i % 2] for i, name in enumerate(LAYOUTS)
    )


def test_replace_by_primary_key_then_by_partition(table, rows):
    table.publish(rows("a1", "a1", "a2", "b1", "b1"))
    table.replace(rows("a1", "b2"), by=["layout_id", "scenario_id"])
    assert content(table) == ["a1", "a2", "b1", "b1", "b2"]
    table.replace(rows("b3"), by=["layout_id"])
    table.append(rows("b1"))
    assert content(table) == ["a1", "a2", "b1", "b3"]


def test_path_unsafe_partition_values_round_trip(out, table, rows):
    names = [
        "x" * 300,
        "=" * 81,
        "__HIVE_DEFAULT_PARTITION__",
        "",
        "a\0b",
        "sha256-plain",
        "a",
    ]
    assert table.publish(rows(*((name, "1") for name in names))).count() == len(names)
    table.replace(rows((names[0], "2")), by=["layout_id"])
    expected = sorted([(names[0], "2"), *((name, "1") for name in names[1:])])
    assert sorted(table.read().collect()) == expected
    inferred_df = out.table("t").read()
    assert sorted(inferred_df.columns) == ["layout_id", "scenario_id"]
    assert sorted(inferred_df.select("layout_id", "scenario_id").collect()) == expected


def test_workspace_deletes_files_on_release_and_exit(spark):
    with Workspace(spark, "test") as workspace:
        first_df, second_df = (
            workspace.keep(spark.range(3, numPartitions=1)) for _ in range(2)
        )
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        workspace.release(first_df)
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_jobs_do_not_modify_session_conf(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", lambda key, _: pytest.fail(f"{key} was set"))
    assert (
        parse_log_lines(spark, odd_dir).count()
        and extract_scenarios(spark, odd_dir).count()
    )


def test_numeric_looking_partition_values_remain_strings(table, rows):
    table.publish(rows(("0016", "x"), ("017", "x")))
    assert content(table) == ["0016x", "017x"]


@pytest.mark.parametrize("hot_scenario", ["md5(string(id))", "'copy'"])
def test_skewed_partition_is_split_into_sorted_files(spark, table, hot_scenario):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 100)) AS layout_id",
        f"if(id % 3 = 0, {hot_scenario}, md5(string(id))) AS scenario_id",
        "sha2(string(id), 256) AS payload",
    )
    assert table.publish(skewed_df).count() == 60_000
    assert len(list(Path(table.path).glob("*/layout_id=hot/*.snappy.parquet"))) > 1
    for file in Path(table.path).glob("*/*/*.parquet"):
        scenario_ids = pq.ParquetFile(file).read()["scenario_id"].to_pylist()
        assert scenario_ids == sorted(scenario_ids)


def test_missing_table_raises_source_error(spark, table, data):
    with pytest.raises(SourceError):
        table.read()
    with pytest.raises(SourceError, match="raw_scenarios"):
        read_table(spark, data.path, "raw_scenarios")


def test_read_table_supports_json_lines(spark, odd_dir, data):
    raw_df = read_table(spark, odd_dir, "raw_scenarios")
    raw_df.write.json(f"{data.path}/raw_scenarios.jsonl")
    assert_same_table(read_table(spark, data.path, "raw_scenarios"), raw_df)


def test_report_history_is_retained(out):
    assert out.read_report("r") is None
    out.write_report("r", {"n": 1})
    out.write_report("r", {"n": INF, "name": "Küste"})
    assert out.read_report("r") == {"n": "inf", "name": "Küste"}
    assert len(list(Path(out.path, "reports/r").glob("*.json"))) == 2


def test_lines_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    lines = ["" if i % 50 == 0 else f"line {i}" for i in range(1, 3000)]
    (tmp_path / "log").write_text("\n".join(lines))
    with scoped_conf(spark, "spark.sql.files.maxPartitionBytes", 4000):
        lines_df = read_numbered_lines(spark, str(tmp_path / "log"))
    assert sorted(map(tuple, lines_df.collect())) == list(enumerate(lines, 1))


def test_output_defaults_to_unique_path_in_checkpoint_dir(spark):
    assert Output(spark).path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Output(spark).path != Output(spark).path


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scoped_conf_is_restored_after_concurrent_overrides(spark):
    key = "spark.sql.files.openCostInBytes"

    def run_with_override() -> None:
        with scoped_conf(spark, key, 1):
            spark.range(10).count()

    run_concurrently(spark, *[run_with_override] * 4)
    assert spark.conf.get(key, None) is None
