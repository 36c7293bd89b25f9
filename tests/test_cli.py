import pytest

from gustline import cli
from gustline.catalog import discover_jobs
from tests.support import make_raw_scenario


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())


def test_job_applies_settings_and_writes_result(data, out, tmp_path, capsys):
    data.add(
        "raw_scenarios",
        [
            make_raw_scenario(1, "Farm1"),
            make_raw_scenario(2, "Farm2"),
            make_raw_scenario(3),
        ],
    )
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"raw_audit": {"layout_pattern": "Farm"}}')
    args = ["--data", data.path, "--out", out.path, "--settings", str(settings_path)]
    assert cli.main(["discover_layouts", *args]) == 0
    assert "total_layouts" in capsys.readouterr().out
    assert out.table(
        "results/discover_layouts", "total_layouts bigint"
    ).read().collect() == [(2,)]


def test_invalid_data_exits_nonzero_only_in_strict_mode(data):
    data.add("raw_scenarios", [make_raw_scenario(1, wind_speed=-1.0)])
    assert cli.main(["validate_raw", "--data", data.path]) == 0
    assert cli.main(["validate_raw", "--data", data.path, "--strict"]) == 1
