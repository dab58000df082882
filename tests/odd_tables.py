"""Small input tables covering edge cases. All rows, secrets and malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal

import numpy as np

from tests.builders import (
    INF,
    NAN,
    make_response_series,
    at,
    make_daily_points,
    entry,
    execution,
    make_export_line,
    make_feed_response,
    make_forecast_config,
    make_extraction_log_row,
    ms,
    make_line_rows,
    pair,
    make_request,
    make_response,
    sample,
    make_selector_run,
    make_request_series,
)

EDGE_CASE_TEXTS = [
    'say "hi"',
    "C:\\new\\\\table",
    "two\nlines",
    "a,b}c={d",
    " padded ",
    "e\u0301",
    "\u00e9",
    "🚚",
    "\uffee",
]
DATE_LABELS = [
    "10/03/2026",
    "10/3/2026",
    "1/3/2026",
    "03/13/2026",
    "13/03/2026",
    "03/03/2026",
    "31/02/2026",
    "29/02/2024",
    "2026-03-10",
    "10/03/26",
    "10/03/2026 ",
    "10/03/2026\n",
    "00/03/2026",
    "10/03/0000",
    "١٠/٠٣/٢٠٢٦",
    "01/01/0001",
]
YEAR_MS = 365 * 86_400_000


def _write_requests() -> list[tuple]:
    day_start_ms = ms("03-10")
    labels = {"job": "shop", "biz_date": "10/03/2026"}
    delays = [-1, 0, 1, 364, 365, YEAR_MS, YEAR_MS + 1]
    boundary_timestamps = [
        -(2**63),
        2**63 - 1,
        -62135596800001,
        -62135596800000,
        253402300799999,
        253402300800000,
        0,
    ]
    return [
        make_request(
            1,
            *[
                make_request_series(
                    (1.0, day_start_ms + delay), unit=str(delay), **labels
                )
                for delay in delays
            ],
        ),
        make_request(
            2, make_request_series(*[(2.0, ts) for ts in boundary_timestamps], **labels)
        ),
        make_request(
            3,
            *[
                make_request_series((3.0, day_start_ms + 5), job="shop", biz_date=label)
                for label in DATE_LABELS
            ],
        ),
        make_request(
            4,
            *[
                make_request_series((4.0, day_start_ms + 5), note=text, **labels)
                for text in EDGE_CASE_TEXTS
            ],
        ),
        make_request(
            5,
            make_request_series(
                (NAN, day_start_ms + 9),
                (INF, day_start_ms + 9),
                (1.0, day_start_ms + 8),
                **labels,
            ),
            make_request_series((-INF, day_start_ms + 9), **labels),
        ),
        make_request(
            6,
            make_request_series((6.0, day_start_ms), name=None, **labels),
            make_request_series((6.0, day_start_ms), note="", **labels),
            received="03-18 00:00",
        ),
        make_request(
            7,
            make_request_series(
                (7.0, day_start_ms),
                extra=[("job", ""), ("unit", "a"), ("unit", "b")],
                **labels,
            ),
        ),
        make_request(
            8,
            make_request_series(
                (8.0, day_start_ms),
                job="",
                extra=[("biz_date", "x"), ("job", "Shop"), ("biz_date", "10/3/2026")],
            ),
        ),
        make_request(
            9,
            make_request_series(**labels),
            make_request_series((9.0, day_start_ms), name=None),
            make_request_series((9.0, day_start_ms), job="shop", biz_date=""),
        ),
        make_request(10),
        make_request(
            11,
            make_request_series(
                (NAN, day_start_ms), (NAN, day_start_ms + 1), unit="nan", **labels
            ),
        ),
        make_request(
            -1,
            make_request_series(
                (0.5, ms("1500-06-01 10:00")),
                (1e300, ms("1500-06-01")),
                job="old",
                biz_date="1/6/1500",
            ),
        ),
    ]


def _store_samples() -> list[tuple]:
    ledger_labels = {"job": "ledger_close", "biz_date": "10/03/2026", "auid": "A"}
    boundary_times = [
        "02-16 08:59:59.999",
        "02-16 09:00",
        "03-04 23:59",
        "03-04 23:59:00.001",
        "03-11 09:00",
        "03-18 09:00",
    ]
    boundary_times += [
        "03-18 09:00:00.001",
        "03-18 23:59",
        "03-18 23:59:00.001",
        "03-19",
        "03-19 00:00:00.001",
        "03-04",
    ]
    burst_times = [
        "22:15:06.999",
        "22:15:07",
        "22:15:07",
        "22:15:07.999",
        "22:15:08",
        "22:17",
        "22:18:00.001",
    ]
    rows = [
        sample(ts, 1, job="ledger_close", biz_date="16/02/2026", auid="E", unit=ts)
        for ts in boundary_times
    ]
    rows += [
        sample(f"03-10 {time}", 0.123456785, **ledger_labels) for time in burst_times
    ]
    rows += [
        sample("03-10 22:15:07", value, name, **ledger_labels)
        for name in (None, "other")
        for value in (2, -2.000000005)
    ]
    rows += [
        sample("03-10 23:00", 3, source=source, **ledger_labels) for source in "ab"
    ]
    rows += [("sales", list(ledger_labels.items())[::-1], at("03-10 22:15:07"), 9.0)]
    rows += [
        sample("03-13 10:00", 4, job="ledger_close", biz_date=label, auid="A")
        for label in DATE_LABELS
    ]
    rows += [
        sample("03-17 10:30", 5, job="ledger_close", note=text)
        for text in EDGE_CASE_TEXTS
    ]
    for day, value in [
        ("02", NAN),
        ("03", -1e12),
        ("04", 999999999999.9999),
        ("05", -INF),
        ("07", 1),
        ("09", 1e-9),
    ]:
        rows += [
            sample(
                f"03-{day} 12:00", v, job="shop", biz_date=f"{day}/03/2026", auid=str(v)
            )
            for v in (value, 7)
        ]
    rows += [
        sample("03-17 08:00", value, job="shop", env="prod") for value in (1, NAN, INF)
    ]
    rows += [
        sample(f"03-17 {time}", 6, job="shop", env="prod")
        for time in ("00:00", "00:30", "01:00", "04:00:00.001")
    ]
    rows += [
        sample("03-17 08:00", 1, None),
        sample("03-17 08:00", 2, ""),
        sample("1969-12-31 23:30"),
        sample("03-17"),
    ]
    rows += [
        sample("03-17", job=job)
        for job in (
            "scheduler",
            "scheduler\n",
            "metrics-store",
            "internal_a",
            "System_",
        )
    ]
    rows += [
        sample("03-17", name="", job="nameless"),
        sample("03-17", biz_date="17/03/2026"),
    ]
    return rows + _control_samples()


def _control_samples() -> list[tuple]:
    expected_count_metric = "expected_number_of_metrics_count"
    watermark_metric = "collector_watermark"
    feed_watermarks = {
        "ahead": ms("03-20") / 1000,
        "friday": ms("03-13 23:59") / 1000,
        "nan": NAN,
        "millis": ms("03-13"),
        "old": -1,
    }
    return [
        *[
            sample("01-01", value, expected_count_metric, job="ledger_close")
            for value in (5, 7)
        ],
        sample("03-18 09:00:00.001", 99, expected_count_metric, job="ledger_close"),
        sample("03-01", NAN, expected_count_metric, job="shop"),
        *[
            sample("03-17", value, "converter_source_wm", job="shop")
            for value in (0, ms("03-12") + 0.9, INF)
        ],
        sample("02-16 09:00", ms("03-18"), "converter_source_wm", job="full"),
        sample(
            "03-17",
            ms("03-10 23:59:58") / 1000,
            "converter_day_wm",
            job="full",
            biz_date="2026-03-10",
        ),
        sample(
            "03-17",
            ms("03-10 12:00") / 1000,
            "converter_day_wm",
            job="shop",
            biz_date="2026-3-10",
        ),
        sample("03-17", 5, "converter_day_wm", job="shop", biz_date="2026-03-01"),
        *[
            sample("03-17", value, watermark_metric, job=feed)
            for feed, value in feed_watermarks.items()
        ],
        sample("03-16", ms("03-16") / 1000, watermark_metric, job="nan"),
    ]


def _export_lines() -> list[tuple]:
    labels = {"job": "shop", "biz_date": "10/03/2026"}
    valid_line = make_export_line((1, ms("03-13")), job="shop")
    times = [
        "02-16 08:59:59.999",
        "02-16 09:00",
        "03-12",
        "03-12 00:00:00.001",
        "03-18 09:00",
        "03-18 09:00:00.001",
    ]
    return make_line_rows(
        [
            *[
                make_export_line((1, ms(t)), job=job, biz_date="10/03/2026", at=t)
                for t in times
                for job in ("shop", "full")
            ],
            *[
                make_export_line((2, ms("03-13")), job="shop", biz_date=label)
                for label in DATE_LABELS
            ],
            *[
                make_export_line((3, ms("03-13")), note=text, **labels)
                for text in EDGE_CASE_TEXTS
            ],
            *[
                make_export_line((value, ms(t)), **labels)
                for value, t in [(4, "03-15"), (5, "03-14"), (6, "03-15"), (7, "03-16")]
            ],
            make_export_line(
                (8, ms("03-14")),
                (9.5, ms("03-14")),
                (None, ms("03-17")),
                (1, None),
                (1, ms("03-19")),
                u="1",
                **labels,
            ),
            make_export_line((1, ms("03-13")), job="", biz_date="10/03/2026"),
            make_export_line((1, ms("03-13")), name="", **labels),
            make_export_line(**labels),
            '{"timestamps":[1773400000000.9,-1.9,1.7734e12],"values":[1e2,-0.5,3,4],'
            + '"\\u006detric":{"__name__":"\\u0078"}}',
            '{"metric":{"__name__":"x"},"values":[1],"timestamps":[1,2],"more":{"values":"text"}}',
            '{"metric":{"__name__":"x","n":1},"values":[1],"timestamps":[1]}',
            '{"metric":{"__name__":"x","n":null},"values":[1],"timestamps":[1]}',
            '{"metric":{"__name__":"x"},"values":[1,"2"],"timestamps":[1,2]}',
            '{"metric":{"__name__":"x"},"values":["NaN"],"timestamps":[1]}',
            '{"metric":{"__name__":"x"},"values":[1,2],"timestamps":[1,"2"]}',
            '{"metric":{"__name__":"x"},"values":[true],"timestamps":[1]}',
            '{"metric":{"__name__":"x"},"values":1,"timestamps":[1]}',
            '{"Metric":{"__name__":"x"},"values":[1],"timestamps":[1]}',
            *[
                valid_line[:-1],
                valid_line[:-2],
                valid_line + "x",
                valid_line + "}",
                valid_line + valid_line,
                f"{valid_line},{valid_line}",
                f"[{valid_line}]",
            ],
            *[
                valid_line.replace('"', "'"),
                f"  {valid_line} ",
                "",
                " ",
                "null",
                "7",
                "{}",
            ],
        ]
    )


def _exposition_lines() -> list[tuple]:
    base_labels = 'job="shop",biz_date="17/03/2026"'
    epoch_seconds = ms("03-17 12:00") // 1000
    values = [
        "1",
        "+1.",
        "-.5",
        "1e3",
        "1E-400",
        "1e999",
        "NaN",
        "+Inf",
        "-Inf",
        "Inf",
        "nan",
        "0x10",
        "1d",
        "1e",
        ".",
    ]
    extra_labels = [
        r'a="\\n"',
        r'a="\\\n\"x\\"',
        r'a="\t"',
        'a="1",a="2"',
        'a="b=\\"c\\",d=\\"e"',
        'a="}{,"',
        'a=""',
        '1a="x"',
    ]
    extra_labels += [
        'a="x",',
        'a = "x"',
        'a="x", b="y"',
        "a='x'",
        'a="🚚"',
        'a="' + r"long\\" * 20_000 + '"',
        'a="x,b=",c="y"',
    ]
    return make_line_rows(
        [
            *[
                f'sales{{{base_labels},case="{i}"}} {value} {epoch_seconds}'
                for i, value in enumerate(values)
            ],
            *[
                f"sales{{{base_labels},{text}}} 1 {epoch_seconds}"
                for text in extra_labels
            ],
            *[f"sales{{{base_labels}}} {value} {epoch_seconds}" for value in (3, 2)],
            *[
                f"undated{{{base_labels}}} 5",
                f"  spaced{{{base_labels}}}   5   {epoch_seconds}  ",
                f"sales {{{base_labels}}} 5",
                f"sales{{{base_labels}}}5",
            ],
            *[
                "bare 1",
                "empty{} 1 0",
                "long 1 99999999999",
                "longer 1 999999999999",
                "minus 1 -5",
                "tab\t1",
                "a:b 1",
            ],
            *[
                "",
                "   ",
                "# comment",
                "  # comment",
                "\t# no comment",
                'cut{a="1',
                "alone",
                "9lives 1",
                "end 1\n",
            ],
        ]
    )


def _range_responses() -> list[tuple]:
    epoch_seconds = ms("03-17") // 1000
    edge_case_pairs = [
        [],
        [epoch_seconds],
        [epoch_seconds, 1],
        [str(epoch_seconds), "1"],
        [None, "1"],
        None,
        "x",
        {"a": 1},
        [epoch_seconds, " 1"],
    ]
    edge_case_pairs += [
        [epoch_seconds + 0.0004, "1e2"],
        [epoch_seconds + 0.0016, "NaN", "extra"],
        [1e30, "1"],
        [-1.5, "-Inf"],
        [1, "Inf"],
    ]
    valid_body = make_response(0, make_response_series(pair("03-16", 1), job="broken"))[
        -1
    ]
    return [
        make_response(
            1,
            make_response_series(*edge_case_pairs, job="shop", env="prod"),
            "no entry",
            None,
            {"values": []},
            {"metric": {}},
        ),
        make_response(
            3,
            make_response_series(
                pair("03-17", 3),
                pair("03-16", 3),
                pair("03-17", 4),
                job="shop",
                env="prod",
            ),
        ),
        make_response(
            2,
            make_response_series(
                pair("03-16", 2), pair("03-18", "+Inf"), env="prod", job="shop"
            ),
        ),
        make_response(
            4,
            *[
                make_response_series(pair("03-17", 5), job=job, note=t)
                for t in EDGE_CASE_TEXTS
                for job in ("shop", "é", "Z")
            ],
        ),
        make_response(
            5,
            make_response_series(pair("03-17", 6)),
            make_response_series(pair("03-17", 7), job=""),
            make_response_series(pair("03-17", 1), name=""),
        ),
        make_response(
            6,
            make_response_series(
                pair("03-17", 8), pair("03-01", 8), job="twice", a="1", b="2"
            ),
            make_response_series(job="no points"),
        ),
        make_response(
            7,
            make_response_series(pair("03-17", 9), job="twice"),
            make_response_series(pair("03-17", "n/a"), job="no points"),
        ),
        make_response(
            8,
            make_response_series(pair("03-17", 9), job="lodger", name="a"),
            make_response_series(pair("1969-07-20", 1), job="lodger"),
        ),
        *[
            make_response(20 + i, body=body)
            for i, body in enumerate(
                [
                    None,
                    "",
                    "<html>",
                    valid_body[:-1],
                    valid_body + "]",
                    valid_body.replace("success", "error"),
                ]
            )
        ],
    ]


def _source_responses() -> list[tuple]:
    dates = [
        "2026-03-17",
        "2026-03-16",
        "2026-03-17T23:30:00-05:00",
        "2026-03-18T00:30:00+02:00",
        "2026-03-16T00:00:00Z",
    ]
    dates += [
        "2026-03-16 10:00:00.5",
        "2026-02-30",
        "2026-03-16T25:00:00",
        "2026-03-16x",
        "16.03.2026",
        "",
        None,
        20260316,
    ]
    fields = {
        "a": 1,
        "A": -2.5,
        "a.b": 1e-7,
        "": 0,
        "text": "3",
        "flag": True,
        "none": None,
        "nested": {"n": 1},
        "l": [1],
    }
    return [
        make_feed_response(
            1,
            "friday",
            "03-17",
            [{"business_date": day, "n": i} for i, day in enumerate(dates)],
        ),
        make_feed_response(
            2,
            "friday",
            "03-16",
            [1, None, "x", json.dumps(fields), [fields], fields, fields, {}],
        ),
        make_feed_response(3, "friday", "03-13", fields),
        make_feed_response(5, "ahead", "03-17", {"n": 2}),
        make_feed_response(4, "ahead", "03-17", {"n": 1}),
        make_feed_response(6, "nan", "03-11", {"n": 1}),
        make_feed_response(7, "nan", "03-10", {"n": 1}),
        make_feed_response(8, "nan", "03-12", {"n": 1}),
        make_feed_response(9, "nan", "03-12", {"n": 2}, status=500),
        *[
            make_feed_response(10 + i, "millis", "03-16", body)
            for i, body in enumerate(['[{"n": 1}', '{"n": 1}x', "5", None])
        ],
        make_feed_response(20, "old", "03-16", '{"n": NaN}'),
        make_feed_response(21, "unmarked", "03-16", {"n": 1}, status=None),
    ]


def _histories() -> dict[int, list]:
    rng = np.random.default_rng(7)
    days = np.arange(200)

    def add_noise(signal: np.ndarray, stddev: float = 1.0) -> list:
        return list(np.round(signal + rng.normal(0, stddev, len(signal)), 2))

    spikes = 60.0 * np.isin(days, [20, 90, 150])
    return {
        1: add_noise(100 + 0.3 * days + 10 * np.sin(2 * np.pi * days / 7)),
        2: [0.1] * 140,
        3: [0.0] * 150 + [5.0] + [-0.0] * 20,
        4: [7.0],
        5: [NAN, NAN],
        6: [*add_noise(50.0 + 0 * days), INF],
        7: [
            None if i % 3 == 1 else value
            for i, value in enumerate(add_noise(-50 + 40.0 * (days > 120)))
        ],
        8: list(1e6 + 0.25 * days),
        9: [1.0, -1.0] * 50,
        10: [1.0, *[None] * 150, 3.0, NAN],
        11: [5.0, 6.0, None, None],
        **{
            12 + i: add_noise(20.0 * (days[:n] > n // 2))
            for i, n in enumerate([9, 10, 19, 20, 23, 47, 79, 80])
        },
        **{20 + i: add_noise(200 + spikes + 3 * np.sin(days)) for i in range(3)},
        23: add_noise(1e9 + spikes, 0.01),
    }


def _metric_points() -> list[tuple]:
    rows = [
        point
        for metric_id, values in _histories().items()
        for point in make_daily_points(metric_id, values)
    ]
    rows += [
        (1, 1, at("03-10") + timedelta(hours=hour), value, None)
        for hour, value in [(5, 1.0), (6, 150.0), (7, NAN)]
    ]
    rows += [(1, 2, at("2025-03-17 23:59:59.999"), -INF, None)]
    rows += make_daily_points(
        1, range(60), job_idx=-3, last=date(2019, 3, 10)
    ) + make_daily_points(2, [1, 2], 5)
    return rows + make_daily_points(2, [1, 2, 4], job_idx=-3, last=date(1970, 1, 1))


def _metric_catalog() -> list[tuple]:
    labels = {
        1: {"env": "prod"},
        2: {"env": "Prod"},
        3: {"env": "prod ", "note": "a,b}c={d"},
        7: {"note": "two\nlines"},
    }
    return [
        *[
            entry(
                1,
                metric_id,
                **labels.get(metric_id, {"env": "prod", "auid": str(metric_id)}),
            )
            for metric_id in _histories()
        ],
        entry(1, 90, name="unused"),
        entry(-3, 1, "ancient"),
        entry(-3, 2, "ancient", "other"),
        entry(5, 2, "twice", a="1", b="2"),
        entry(4, 7, "twice", b="2", a="1"),
        entry(4, 9, "lodger"),
    ]


SELECTORS = [
    "sales",
    '{job="shop"}',
    " sales { env = 'prod' , job =~ \"sh.p\" } ",
    '{job=~"sho"}',
    '{job=~"shopx?"}',
    '{env=""}',
    '{job=~"x|shop",env!="prod"}',
    '{env!~"prod|"}',
    '{note="a,b}c={d"}',
    '{note=~"two.lines"}',
    '{job=~"(?i)SHOP"}',
    '{__name__=~"sal.*",job=""}',
    '{job=~"("}',
    '{job!~"a)(b"}',
    '{job="shop"',
    '{job="shop",}',
    "{}",
    "",
    "{job=shop}",
    'sales{__name__="other"}',
    '{job="ledger_close",biz_date=""}',
]


def _selector_runs() -> list[dict]:
    model_configs = [
        '{"changepoint_prior_scale": 0.5, "seasonality_prior_scale": "1"}',
        '{"seasonality_prior_scale": 2}',
    ]
    model_configs += [
        '{"changepoint_prior_scale": 1',
        None,
        '{"x": {"changepoint_prior_scale": 1}}',
        "[1]",
        "true",
    ]
    return [
        *[
            make_selector_run(run_id, selector, "03-17")
            for run_id, selector in enumerate(SELECTORS, 1)
        ],
        make_selector_run(
            30,
            "sales",
            "03-16 00:30",
            status="failed",
            duration_seconds=Decimal("99999999.99"),
        ),
        make_selector_run(31, "sales"),
        make_selector_run(32, "sales", job_id="daily", status="running"),
        make_selector_run(33, "other", "03-19"),
        *[
            make_selector_run(50 - i, "sales", run_kind="forecast", model_config=text)
            for i, text in enumerate(model_configs)
        ],
    ]


def _extraction_log() -> list[dict]:
    return [
        make_extraction_log_row("ledger_close", "03-10", "03-11", "03-12"),
        make_extraction_log_row("ledger_close", "03-10", "03-12", error_message=""),
        make_extraction_log_row(
            "ledger_close", "03-09", "03-12", error_message="two\nlines"
        ),
        make_extraction_log_row(
            "ledger_close",
            "03-13",
            "03-14",
            "03-13 10:00",
            execution_time_seconds=Decimal("1.005"),
        ),
        make_extraction_log_row(
            "shop", "03-04", "03-12", "03-04 11:59:59.999", records_processed=2
        ),
        make_extraction_log_row(
            "idle", "2025-01-04", "2025-01-05", error_message="lost"
        ),
    ]


def _job_executions() -> list[dict]:
    secrets = {
        "Token": "",
        "pwd": "1234",
        "api_keys": ["12345", "🚚é🚚é🚚é", 7, 0.5, True, None, [{"name": "open"}]],
    }
    nested_config = {
        "auth": {"user": "me", "ports": [1, 2.5, False, None]},
        "empty": {},
        "none": [],
        "Deep": {"a": {"SALT": "grains"}},
    }
    counters = {
        "total_number_published_metrics": "3",
        "data_collected": 2.9,
        "failed_count": -1.9,
        "failed_series": 4,
    }
    counters |= {
        "metrics_saved_count": True,
        "timeseries_processed": None,
        "notebooks_executed": 1e2,
        "processed_count": 0,
    }
    job_types = [
        "collector",
        "extractor",
        "series_extract",
        "forecast",
        "notebooks",
        "report",
        "cleanup",
        "Collector",
    ]
    start_times = [
        "03-16 05:59:59",
        "03-16 06:00",
        "03-14 12:00",
        "03-15 23:59",
        "03-17 00:00",
        "1969-12-29 03:00",
    ]
    cutoff_configs = [
        {},
        {"cutoff_hour": 0},
        {"cutoff_hour": 24},
        {"cutoff_hour": "0"},
        {"cutoff_hour": 0.5},
        '{"cutoff_hour": 0',
    ]
    durations = [" 2H ", "90", 90, "1.5h", "1234567890", "10 m", "0d", None, "-5"]
    rows = [execution(0, job_type, counters) for job_type in job_types]
    rows += [
        execution(0, "collector", text, exit_code=code)
        for text, code in [(None, None), ('{"failed_count": 1', 2)]
    ]
    rows += [
        execution(
            0,
            "cleanup",
            {"failed_count": 3, "processed_count": 1},
            secrets | nested_config,
        )
    ]
    rows += [
        execution(0, "report", None, config, started_at=at(start))
        for start in start_times
        for config in cutoff_configs
    ]
    for i, duration in enumerate(durations):
        config = {
            "jobs": " shop, ,full,shop ,",
            "source_overlap_duration": duration,
            "source_initial_lookback": duration,
        }
        rows += [
            execution(0, "converter", None, job_config, job_id=f"c{i}")
            for job_config in ({"jobs": "earlier"}, config)
        ]
    return [{**row, "execution_id": i} for i, row in enumerate(rows, 1)]


def _forecast_configs() -> list[dict]:
    invalid_params = '{"interval_width": 7, "changepoint_prior_scale": -1, "weekly_seasonality": "auto", "seasonality_mode": 1}'
    return [
        *[
            make_forecast_config(config_id, selector, enabled=config_id != 2)
            for config_id, selector in enumerate(SELECTORS, 1)
        ],
        make_forecast_config(
            30,
            "sales",
            history_days=0,
            history_offset_days=1,
            min_history_points=0,
            cutoff_hour=0,
        ),
        make_forecast_config(31, "sales", forecast_horizon_days=0),
        make_forecast_config(
            32,
            "sales",
            history_days=10,
            min_history_points=2,
            model_params=invalid_params,
        ),
        make_forecast_config(
            33,
            "sales",
            model_params='{"seasonality_mode": "multiplicative", "seasonality_prior_scale": 0}',
        ),
        make_forecast_config(
            34, "sales", history_days=3000, forecast_horizon_days=1, model_params="{"
        ),
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Return edge-case rows for every input table, keyed by table name."""
    return {
        "write_requests": _write_requests(),
        "store_samples": _store_samples(),
        "export_lines": _export_lines(),
        "exposition_lines": _exposition_lines(),
        "range_responses": _range_responses(),
        "source_responses": _source_responses(),
        "metric_catalog": _metric_catalog(),
        "metric_points": _metric_points(),
        "extraction_log": _extraction_log(),
        "selector_runs": _selector_runs(),
        "job_executions": _job_executions(),
        "forecast_configs": _forecast_configs(),
    }
