"""Tests for the forecast config audit, using a catalog small enough to verify by hand."""

from daymark.plans.audit_configs import audit_configs
from tests.builders import entry, make_forecast_config, collect_tuples


def test_audit_reports_each_verdict_and_only_runnable_configs_override_others(
    job_context,
):
    configs = [
        make_forecast_config(
            1, '{unit="a"}', model_params='{"holidays": [], "colour": 1}'
        ),
        make_forecast_config(2, "sales"),
        make_forecast_config(3, '{unit="b"}'),
        make_forecast_config(4, '{unit=~"(a|b|/)*"}'),
        make_forecast_config(5, "sales", enabled=False),
        make_forecast_config(6, "{unit="),
        make_forecast_config(7, "refunds"),
    ]
    catalog = [
        entry(1, 1, unit="a"),
        entry(1, 2, unit="b"),
        entry(1, 3, unit="ab/" * 100_000),
    ]
    context = job_context(forecast_configs=configs, metric_catalog=catalog)
    assert collect_tuples(audit_configs(context).rows.drop("job_id", "enabled")) == [
        (1, 1, 0, 1, "colour,holidays", "overridden"),
        (2, 3, 0, 1, "", "ok"),
        (3, 1, 0, 0, "", "ok"),
        (4, 2, 1, 0, "", "undecided"),
        (5, 3, 0, 0, "", "ok"),
        (6, 0, 0, 0, "", "malformed"),
        (7, 0, 0, 0, "", "no_series"),
    ]
    undecided = audit_configs(context, list_undecided=True)
    assert collect_tuples(undecided.rows, "config_id", "metric_id", "job") == [
        (4, 3, "shop")
    ]
    assert undecided.counters() == {
        "malformed": 1,
        "undecided": 1,
        "no_series": 1,
        "overridden": 1,
        "ok": 3,
        "undecided_pairs": 1,
    }


def test_lists_undecided_series_without_broadcast_join(job_context, many_partitions):
    catalog = [entry(1, 1, unit="a"), entry(1, 3, unit="ab/" * 100_000)]
    context = job_context(
        forecast_configs=[make_forecast_config(4, '{unit=~"(a|b|/)*"}')],
        metric_catalog=catalog,
    )
    assert collect_tuples(
        audit_configs(context, list_undecided=True).rows, "config_id", "metric_id"
    ) == [(4, 3)]
