"""User-defined features run alongside built-in ones, and a failure nulls only that feature's value."""

import json

import pytest

from daymark.cli import main
from daymark.operators.custom_features import NOT_FINITE_ERROR
from daymark.plans.assess import compute_features
from tests.builders import make_daily_points, collect_tuples, write_tables

POINTS = make_daily_points(1, [4, None, 1, *[2] * 7]) + make_daily_points(2, range(10))
POINTS += make_daily_points(3, [5] * 20) + make_daily_points(4, range(9))


def test_feature_failures_are_isolated_per_row(job_context):
    def mutate_input_and_return_text(signal):
        signal[:] = 0
        return "no number"

    custom = [
        {"name": "wiping", "function": mutate_input_and_return_text},
        {
            "name": "second",
            "function": lambda signal, at: signal[at],
            "parameters": {"at": 1},
        },
        {"name": "inverse", "function": lambda signal: 1 / signal[0]},
        {"name": "geometric", "function": "daymark.models.signals:geometric_mean"},
    ]
    result = compute_features(
        job_context(metric_points=POINTS), ["mean", "data_points"], custom
    )
    values = {
        (metric_id, name): value
        for metric_id, name, value in collect_tuples(
            result.rows, "metric_id", "feature", "value"
        )
    }
    names = "mean", "data_points", "wiping", "second", "inverse", "geometric"
    assert [values.pop((1, name)) for name in names] == [
        2.3,
        9,
        None,
        4,
        0.25,
        pytest.approx(2**1.1),
    ]
    assert [values.pop((2, name)) for name in names] == [
        4.5,
        10,
        None,
        1,
        None,
        None,
    ] and not values
    assert result.rows.filter("failed != (value IS NULL)").isEmpty()

    report = result.counters()["features"]
    assert [report[name]["failures"] for name in names] == [0, 0, 2, 0, 1, 1]
    assert report["inverse"]["error"] == NOT_FINITE_ERROR
    assert (
        report["geometric"]["error"]
        == "ValueError: a geometric mean needs positive values"
    )


@pytest.mark.parametrize(
    ("built_in", "custom", "complaint"),
    [
        (["charm"], [], "unknown feature charm"),
        (["mean", "mean"], [], "repeated feature mean"),
        (["mean"], [{"name": "mean", "function": len}], "repeated feature mean"),
        (
            [],
            [{"name": "lost", "function": "numpy:nothing_like_it"}],
            "cannot load feature lost",
        ),
        ([], [{"name": "idle"}], "invalid feature"),
        ([], [], "at least one"),
    ],
)
def test_rejects_invalid_features(job_context, built_in, custom, complaint):
    with pytest.raises(ValueError, match=complaint):
        compute_features(job_context(metric_points=POINTS), built_in, custom)


def test_cli_accepts_importable_function_as_custom_feature(spark, tmp_path, capsys):
    path_args = [
        "--input",
        write_tables(tmp_path, metric_points=POINTS),
        "--output",
        str(tmp_path / "output"),
    ]
    feature = json.dumps(
        {"name": "p90", "function": "numpy:quantile", "parameters": {"q": 0.9}}
    )
    assert (
        main(
            [
                "features",
                *path_args,
                "--built-in",
                "mean",
                "--custom",
                feature,
                "--show",
                "9",
            ]
        )
        == 0
    )
    assert "|8.1 " in capsys.readouterr().out
