"""Compare each query expressible in SQL with its DuckDB reference result on the same tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from daymark.queries import (
    classes_sql,
    forecasts_sql,
    ingest_sql,
    monitoring_sql,
    query_functions,
    store_sql,
)
from tests.comparison import assert_same_rows, run_sql


def _get_reference_sql(name, query_fn):
    return getattr(
        importlib.import_module(f"{query_fn.__module__}_sql"), name.upper(), None
    )


FULL_QUERY_SQL = {
    name: sql
    for name, query_fn in query_functions().items()
    if (sql := _get_reference_sql(name, query_fn))
}
COLUMN_SUBSET_SQL = {
    "ingest_forward_lines": ingest_sql.FORWARDED_SAMPLES,
    "reorganize_fact_table": store_sql.MONTHLY_CHUNKS,
    "audit_forecast_configs": forecasts_sql.OVERRIDDEN_SERIES,
    "forecast_on_step_grid": forecasts_sql.GRID_STEPS,
    "check_forecasts_against_actuals": forecasts_sql.CHECKED_DAYS,
    "refused_json_documents": monitoring_sql.MALFORMED_DOCUMENTS,
    "classify_predictability": classes_sql.PREDICTABILITY_CLASSES,
    "classify_weekly_monthly": classes_sql.WEEKLY_MONTHLY_CLASSES,
}


@pytest.fixture(scope="module", autouse=True)
def results_ahead(request, result_of):
    """Precompute the selected queries concurrently, since small queries leave most cores idle.

    Any errors are raised later by the corresponding tests.
    """
    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            if item.module is request.module:
                pool.submit(
                    result_of,
                    item.callspec.params["name"],
                    item.callspec.params["data"],
                )


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", FULL_QUERY_SQL)
def test_query_matches_reference_sql(result_of, folders, name, data):
    assert_same_rows(
        result_of(name, data), run_sql(FULL_QUERY_SQL[name], folders[data])
    )


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", COLUMN_SUBSET_SQL)
def test_column_subset_matches_reference_sql(result_of, folders, name, data):
    expected = run_sql(COLUMN_SUBSET_SQL[name], folders[data])
    assert_same_rows(result_of(name, data).select(expected.column_names), expected)
