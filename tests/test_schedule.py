"""Test that the daily schedule runs each job once per business date, even after interruptions."""

import json
from pathlib import Path

import pytest

from daymark.cli import JOBS, STREAMS, build_parser, main
from daymark.plans import extract_series
from daymark.plans.report import TELEMETRY
from daymark.plans.schedule import DAILY_JOBS, Settings, run_day
from daymark.queries import query_functions
from daymark.storage.facts import FactStore
from daymark.storage.run_log import RunLog
from daymark.storage.warehouse import Warehouse
from tests.builders import (
    NOW,
    make_export_line,
    ms,
    make_line_rows,
    sample,
    make_selector_run,
    collect_tuples,
    write_tables,
)


def _write_settings_file(tmp_path, input_folder, extra_toml=""):
    path = tmp_path / "settings.toml"
    path.write_text(
        f'input_folder = "{input_folder}"\noutput_folder = "{tmp_path / "output"}"\n{extra_toml}'
    )
    return str(path)


def test_resumed_daily_run_matches_uninterrupted_run(
    spark, folders, result_of, tmp_path
):
    # Dummy password for testing only.
    extra_toml = '[deployment.database]\nhost = "db"\npassword = "not-a-real-one"'
    settings = Settings.from_file(
        _write_settings_file(tmp_path, folders["small"], extra_toml)
    )
    run_day(spark, settings, NOW, only="convert_business_dates")
    executions_df = run_day(spark, settings, NOW)
    assert collect_tuples(run_day(spark, settings, NOW)) == collect_tuples(
        executions_df
    )

    expected = [
        (name, result_of(name, "small").num_rows, True) for name in sorted(DAILY_JOBS)
    ]
    assert (
        collect_tuples(executions_df, "job_id", "rows_written", "completed") == expected
    )
    assert (
        json.loads(executions_df.first().config_json)["deployment.database.password"]
        == "no**********ne"
    )

    warehouse = Warehouse(spark, settings.output_folder)
    assert (
        warehouse.read(TELEMETRY).filter("metric = 'run_time' AND value > 0").count()
        == 6
    )
    facts = FactStore(warehouse)
    key_cols = ["job_idx", "metric_id"]
    assert facts.catalog().groupBy(*key_cols).count().filter("count > 1").isEmpty()
    assert facts.points().join(facts.catalog(), key_cols, "left_anti").isEmpty()


def test_failed_jobs_are_recorded_and_retried_without_blocking_others(spark, tmp_path):
    line = make_export_line((1, ms("03-17")), job="shop", biz_date="17/03/2026")
    folder = write_tables(
        tmp_path / "input",
        store_samples=[sample("03-17")],
        export_lines=make_line_rows([line]),
    )
    settings = Settings(folder, str(tmp_path / "output"))

    def run_and_get_completed_jobs():
        executions_df = run_day(spark, settings, NOW)
        assert collect_tuples(executions_df, "position") == [
            (position,) for position in range(1, 7)
        ]
        return {
            name: row_count
            for name, row_count in collect_tuples(
                executions_df.filter("completed"), "job_id", "rows_written"
            )
        }

    first_run = run_and_get_completed_jobs()
    assert first_run == {
        "convert_business_dates": 1,
        "extract_business_days": 0,
        "extract_series_incremental": 0,
    }
    write_tables(tmp_path / "input", extraction_log=[])
    assert run_and_get_completed_jobs() == first_run | {"completeness_report": 0}


def test_run_records_are_visible_immediately_and_persist_after_failure(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(
        tmp_path / "input",
        store_samples=[sample("03-17")],
        selector_runs=[make_selector_run(1, "sales")],
    )
    settings = Settings(folder, str(tmp_path / "output"))
    mid_run_statuses = []

    def read_statuses():
        return collect_tuples(
            RunLog(Warehouse(spark, settings.output_folder), NOW, folder).runs(),
            "run_id",
            "status",
        )

    def capture_statuses_and_fail(*_):
        mid_run_statuses.extend(read_statuses())
        raise OSError("made-up failure")

    monkeypatch.setattr(extract_series, "_outcomes", capture_statuses_and_fail)
    assert collect_tuples(
        run_day(spark, settings, NOW, only="extract_series_incremental"), "completed"
    ) == [(False,)]
    assert (mid_run_statuses, read_statuses()) == (
        [(1, None), (2, "running")],
        [(1, None), (2, "failed")],
    )
    assert FactStore(Warehouse(spark, settings.output_folder)).points().isEmpty()


@pytest.mark.parametrize(
    "more",
    [
        "colour = 1",
        "cutoff_hour = 24",
        'cutoff_hour = "6"',
        "[jobs.make_coffee]",
        "[jobs.collect_source_records]\nday_limit = 0",
        "[jobs.collect_source_records]\nlimit = 3",
        '[jobs.convert_business_dates]\njobs = "shop"',
        "[jobs.convert_business_dates]\njobs = [1]",
        "not toml",
    ],
)
def test_invalid_settings_are_rejected_before_any_write(spark, tmp_path, more):
    with pytest.raises(SystemExit) as exc_info:
        main(["schedule", _write_settings_file(tmp_path, tmp_path, more)])
    assert exc_info.value.code == 2 and not (tmp_path / "output").exists()


def test_unknown_job_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown job"):
        run_day(
            spark,
            Settings(str(tmp_path), str(tmp_path / "output")),
            NOW,
            only="make_coffee",
        )


def test_example_settings_are_valid():
    assert Settings.from_file(
        str(Path(__file__).parents[1] / "settings.example.toml")
    ).jobs


def test_cli_passes_options_and_prints_report(spark, tmp_path, capsys):
    folder = write_tables(
        tmp_path, store_samples=[sample("03-17", job="shop", biz_date="01/03/2026")]
    )
    common_args = [
        "--input",
        folder,
        "--output",
        str(tmp_path / "output"),
        "--now",
        "2026-03-18T09:00",
    ]
    assert (
        main(
            [
                "delete-by-date",
                *common_args,
                "--job",
                "shop",
                "--comparison",
                "lt",
                "--threshold",
                "2026-03-02",
                "--apply",
            ]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["deleted"] == 1
    assert main(["query", "discover_jobs", "--input", folder]) == 0
    assert "shop" in capsys.readouterr().out


def test_cli_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in (*JOBS, *STREAMS))


def test_cli_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(query_functions()) and all(
        line.endswith(".") for line in lines
    )
