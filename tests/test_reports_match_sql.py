"""Check that every report with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pingtrail.queries.catalog import REPORTS, sql_for
from tests.support import assert_same_rows, collect_sorted_rows

DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}

# Together, these reports cover every use of track slicing, skew joins and tiled pair generation.
SKEW_SENSITIVE = [
    "home_hybrid",
    "night_dwell_time",
    "od_transitions",
    "stay_episodes",
    "frequent_routes",
    "outflow_vs_baseline",
    "home_summary",
    "od_public_release",
    "device_exposure",
    "contact_network_devices",
    "cluster_contact_mixing",
]


def run(name, spark, data_dir):
    result_df = REPORTS[name](spark, data_dir)
    return result_df.dtypes, collect_sorted_rows(result_df)


def assert_matches_sql(dtypes, rows, expected):
    assert [name for name, _ in dtypes] == expected.columns
    assert [DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in dtypes] == list(
        map(str, expected.types)
    )
    assert rows
    assert_same_rows(rows, expected.fetchall())


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the selected reports concurrently, since a single report leaves most cores idle on small data."""
    selected_tests = [
        item
        for item in request.session.items
        if item.originalname == "test_report_matches_its_sql"
    ]
    report_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run, name, spark, data_dir) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in REPORTS if sql_for(name)])
def test_report_matches_its_sql(name, running, duck):
    assert_matches_sql(*running[name].result(), duck.sql(sql_for(name)))


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
@pytest.mark.usefixtures("as_if_huge")
def test_report_matches_sql_when_hot_keys_are_split(name, spark, data_dir, duck):
    assert_matches_sql(*run(name, spark, data_dir), duck.sql(sql_for(name)))
