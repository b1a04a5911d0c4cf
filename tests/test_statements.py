"""Every query with reference SQL must return exactly the same result as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql, plan_text
from tests.settings import LARGE_DATA_CONF, DST_TIMEZONE_CONF, applied
from wardlens import catalog

QUERIES_WITH_SQL = {
    name: query for name, query in catalog.queries().items() if catalog.statement(query)
}
SETTINGS_BY_EXPORT = {
    "small_export": {},
    "awkward_export": LARGE_DATA_CONF | DST_TIMEZONE_CONF,
    "empty_export": {},
}
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def check(spark, query, folder):
    df = query(spark, folder)
    plan = plan_text(df)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    assert_matches_sql(df, folder, catalog.statement(query))


@pytest.fixture(scope="module", params=SETTINGS_BY_EXPORT)
def outcomes(request, spark):
    """Check the selected queries on one export and return futures by query name.

    The checks run concurrently because a single query leaves most cores idle.
    """
    folder = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    with applied(spark, SETTINGS_BY_EXPORT[request.param]), ThreadPoolExecutor(
        6
    ) as pool:
        return {
            name: pool.submit(check, spark, QUERIES_WITH_SQL[name], folder)
            for name in sorted(selected)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()
