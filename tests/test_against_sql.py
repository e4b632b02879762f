"""Every query that has expected-result SQL returns the same multiset of rows as
DuckDB running that SQL over the same tables."""

import pytest

import comparing
from comparing import data_dir
from perkline.plans import oracle
from perkline.registry import QUERIES

SQL = oracle.all_sql()


@pytest.fixture(scope="module")
def duck_connections():
    cons = {}

    def get(sf):
        if sf not in cons:
            cons[sf] = comparing.duck(data_dir(sf))
        return cons[sf]

    return get


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, tables_dir, duck_connections, name, sf):
    df = QUERIES[name](spark, data_dir(sf))
    problem = comparing.diff(df, duck_connections(sf), SQL[name])
    assert problem == "", problem
