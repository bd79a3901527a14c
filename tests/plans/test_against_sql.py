import os
from pathlib import Path

import duckdb
import pytest

from scenelake import schemas
from scenelake.plans import sql
from scenelake.plans.lookup import get_all_plans
from tests.compare import assert_rows

STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for table in schemas.TABLES:
        path = f"{data_dir}/{table}.parquet"
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
    return connection


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(spark, data_dir, database, name):
    result = get_all_plans()[name](spark, data_dir)
    expected = database.sql(STATEMENTS[name])
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_every_plan_has_reference_sql_or_dedicated_test():
    test_sources = "".join(
        path.read_text() for path in Path(__file__).parent.glob("test_*.py")
    )
    assert not [
        name
        for name in get_all_plans()
        if name not in STATEMENTS and f"test_{name}(" not in test_sources
    ]
