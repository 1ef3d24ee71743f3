"""Check that every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from playmart.analytics import expected_sql as analytics_sql
from playmart.analytics.queries import preview_songplays
from playmart.cli import get_query_registry
from playmart.plans import expected_sql as plans_sql
from playmart.quality import expected_sql as quality_sql
from tests.support import assert_matches_sql, bag, column, run_sql, to_tuples

pytestmark = pytest.mark.usefixtures("scalable_plans")

SQL_REFERENCE_CASES = [
    pytest.param(query, getattr(module, name.upper()), id=name)
    for name, query in get_query_registry().items()
    for module in (plans_sql, analytics_sql, quality_sql)
    if hasattr(module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), folder, sql)


def test_preview_returns_up_to_five_distinct_facts(spark, folder):
    facts = to_tuples(run_sql(folder, plans_sql.FACTS_WITHOUT_IDS))
    preview_rows = preview_songplays(spark, folder).collect()
    assert (
        len({row.songplay_id for row in preview_rows} & set(range(len(facts))))
        == len(preview_rows)
        == min(5, len(facts))
    )
    assert bag(row[1:] for row in preview_rows) <= bag(facts)
