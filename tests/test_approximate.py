"""The approximate profiles stay within their stated error, checked against exact DuckDB counts."""

import pytest

from citylens.plans import catalog
from citylens.plans.oracle import CITIES
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.q: r.value for r in catalog.approx_population_quantiles(spark, d).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    _, pops = duck(d, f"WITH {CITIES} SELECT population FROM cities WHERE population >= 1")
    values = [p for (p,) in pops]
    n = len(values)
    for q, v in got.items():
        assert v in set(values)
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.country: r.distinct_cities for r in catalog.approx_distinct_cities_per_country(spark, d).collect()}
    _, exact = duck(d, f"WITH {CITIES} SELECT upper(country), count(DISTINCT city) FROM cities "
                       "WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY 1")
    exact = dict(exact)
    assert set(got) == set(exact)
    errors = [abs(got[c] - exact[c]) / exact[c] for c in exact]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
