"""Physical plans have the intended shape."""

import re

import pytest

from citylens.operators import joins, ranking
from citylens.sources.city_lines import parse_city_records
from citylens.sources.regions import parse_region_records
from citylens.sources.tables import load_table


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    d = f"{data_root}/sf0.01"
    return (parse_city_records(load_table(spark, d, "city_lines")),
            parse_region_records(load_table(spark, d, "region_lines")))


def test_top_k_is_take_ordered(inputs):
    assert "TakeOrderedAndProject" in _plan(ranking.top_k_cities(inputs[0], 100))


def test_join_strategies(inputs):
    cities, regions = inputs
    plan = _plan(joins.sorted_join(cities, regions))
    assert "BroadcastHashJoin" in plan.split("Initial Plan")[0]
    assert "BroadcastHashJoin" in _plan(joins.lookup_join(cities, regions))
