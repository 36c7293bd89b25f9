from pathlib import Path

import pytest

from gustline.errors import DataQualityError, SchemaError, SourceError
from gustline.plans import monitoring, serving
from gustline.settings import Settings
from gustline.sources.models import ModelRegistry
from tests.odd_tables import REQUEST_RECORD
from tests.support import (
    MONDAY,
    NAN,
    assert_same_table,
    make_api_request,
    collect_dicts,
    make_registry_row,
)


@pytest.fixture
def service(data):
    data.add("model_registry", [make_registry_row(1)])
    return data


def test_requests_return_expected_status_codes(spark, service):
    bodies_by_status = {
        200: [
            REQUEST_RECORD,
            REQUEST_RECORD | {"wind_speed": "12.5"},
            [REQUEST_RECORD],
            [REQUEST_RECORD] * 500,
        ],
        400: [[], [REQUEST_RECORD] * 501],
        422: [
            REQUEST_RECORD | {"wind_speed": -10},
            REQUEST_RECORD | {"wind_direction": 361},
            REQUEST_RECORD | {"turbulence_intensity": 1.5},
            REQUEST_RECORD | {"num_turbines": 0},
            REQUEST_RECORD | {"wind_speed": "fast"},
            {"wind_speed": 5},
            [REQUEST_RECORD, REQUEST_RECORD | {"num_turbines": 2.5}],
            [REQUEST_RECORD] * 501 + [None],
        ],
    }
    for status, bodies in bodies_by_status.items():
        service.add(
            "api_requests",
            [make_api_request(f"{status}-{i}", body) for i, body in enumerate(bodies)],
        )
    responses = collect_dicts(serving.serve_requests(spark, service.path))
    assert len(responses) == 14
    assert all(
        row["request_id"].startswith(str(row["status_code"])) for row in responses
    )


@pytest.mark.parametrize(
    ("output", "served"),
    [
        (-999.0, 0.0),
        (0.125, 0.12),
        (0.375, 0.38),
        (2.675, 2.67),
        (0.025, 0.03),
        (1e307, 1e307),
    ],
)
def test_outputs_are_clipped_and_rounded_half_to_even(spark, data, output, served):
    data.add("model_registry", [make_registry_row(1, intercept=output, weights=[])])
    data.add("api_requests", [make_api_request("a", [REQUEST_RECORD] * 3)])
    assert (
        serving.serve_requests(spark, data.path).first().predictions_kw == [served] * 3
    )


def test_monitoring_parses_serving_logs(spark, service, out):
    batch = make_api_request("a", [REQUEST_RECORD, REQUEST_RECORD | {"wind_speed": 3}])
    service.add(
        "api_requests",
        [batch, batch, make_api_request("refused", [REQUEST_RECORD, {}])],
    )
    serving.serve_requests(spark, service.path, out.path)
    entries = monitoring.parse_log_lines(spark, out.path).sort("line_no").collect()
    assert [
        (row.prediction_kw, row.num_turbines, row.model_version) for row in entries
    ] == [
        (1000.0, 20, "1"),
        (300.0, 20, "1"),
    ]
    assert entries[0].logged_at == MONDAY


def test_rerun_logs_only_new_requests_in_timestamp_order(spark, service, out):
    for days in ([3, 1, 2, 0], [5, 4], []):
        service.add(
            "api_requests",
            [make_api_request(f"r{day}", REQUEST_RECORD, day) for day in days],
        )
        serving.serve_requests(spark, service.path, out.path)
    entries = monitoring.parse_log_lines(spark, out.path).sort("line_no").collect()
    assert [(row.logged_at - MONDAY).days for row in entries] == [0, 1, 2, 3, 4, 5]


def test_logging_failure_does_not_stop_scoring(spark, service, out, caplog):
    service.add("api_requests", [make_api_request("a", REQUEST_RECORD)])
    Path(out.path).mkdir()
    Path(out.path, "predictions.jsonl").write_text(
        "a file where the log's folder should be"
    )
    assert serving.serve_requests(
        spark, service.path, out.path
    ).first().predictions_kw == [1000]
    assert "could not be logged" in caplog.text


@pytest.mark.parametrize(
    ("model", "error", "complaint"),
    [
        (make_registry_row(1, is_champion=False), SourceError, "no champion"),
        (
            make_registry_row(1, feature_names=[], weights=[]),
            SourceError,
            "no feature list",
        ),
        (
            make_registry_row(1, feature_names=["air_density"]),
            SchemaError,
            "air_density",
        ),
    ],
)
def test_scoring_requires_champion_with_known_features(
    spark, data, model, error, complaint
):
    data.add("model_registry", [model])
    data.add("api_requests", [make_api_request("a", REQUEST_RECORD)])
    data.add("prediction_log", [])
    for job in (serving.serve_requests, serving.serving_feature_vectors):
        with pytest.raises(error, match=complaint):
            job(spark, data.path)


def test_bulk_scoring_quarantines_invalid_rows(spark, service, out):
    invalid_row = {
        "row_id": 2,
        "wind_speed": NAN,
        "wind_direction": 400.0,
        "num_turbines": 1.5,
    }
    service.add("model_inputs", [REQUEST_RECORD | {"row_id": 1}, invalid_row])
    assert serving.bulk_score(spark, service.path, out.path).collect() == [
        (1, 1, 1000, 1, 50)
    ]
    assert out.table(
        "unscored_rows", "violations array<string>"
    ).read().first().violations == [
        "wind_speed:not_a_number",
        "wind_direction:out_of_range",
        "turbulence_intensity:missing",
        "num_turbines:not_whole",
    ]
    with pytest.raises(DataQualityError):
        serving.bulk_score(spark, service.path, out.path, Settings(strict=True))


@pytest.mark.parametrize(
    ("intercept", "speed", "kpis"),
    [
        (0.0, 10.4, (2500, 1000, 0.5, 50)),
        (0.0, 25.5, (2500, 0, 0.5, 50)),
        (-2500.0, 10.0, (0, 0, None, 0)),
    ],
)
def test_power_curve_kpis_match_expected_values(spark, data, intercept, speed, kpis):
    data.add("model_registry", [make_registry_row(1, intercept=intercept)])
    data.add(
        "api_requests",
        [make_api_request("a", REQUEST_RECORD | {"wind_speed": speed})] * 2,
    )
    assert serving.power_curve_kpis(spark, data.path).collect() == [("a", *kpis)]


def test_scoring_uses_current_champion_after_promotion_and_rollback(
    spark, service, out
):
    service.add(
        "model_registry",
        [make_registry_row(0), make_registry_row(2, False, weights=[110.0])],
    )
    service.add(
        "prediction_log", [REQUEST_RECORD | {"entry_id": 1, "logged_at": MONDAY}]
    )
    service.add("api_requests", [make_api_request("a", REQUEST_RECORD)])
    registry = ModelRegistry(service.path, out)
    models = registry.read().drop("is_champion").toArrow()

    def score_request() -> tuple:
        return serving.serve_requests(spark, service.path, out.path).first()[-2:]

    promotion = serving.promote_champion(spark, service.path, out.path).first()
    assert promotion[1:] == (1, 2, 1, 1000, 1100, 100)
    assert serving.promote_champion(spark, service.path, out.path).first()[1:3] == (
        2,
        2,
    )
    assert score_request() == ([1100], 2)
    assert registry.read().filter("is_champion").count() == 1
    assert_same_table(registry.read().drop("is_champion"), models)

    serving.promote_champion(spark, service.path, out.path, version_no=1)
    assert score_request() == ([1000], 1)
    with pytest.raises(SourceError, match="no version 7"):
        serving.promote_champion(spark, service.path, out.path, version_no=7)
