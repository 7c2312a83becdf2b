"""Field parsing of city and region lines, including malformed lines."""

import datetime as dt

from citylens.sources.city_lines import parse_city_records
from citylens.sources.regions import parse_region_records
from tests.fixtures import T0, city_lines_df, region_lines_df


def _one(spark, line):
    return parse_city_records(city_lines_df(spark, [line])).collect()[0]


def test_seven_fields(spark):
    r = _one(spark, "aa,alpha,Alpha,01,1000,10.5,20.25")
    assert (r.country, r.city, r.accent_city, r.region, r.population, r.latitude, r.longitude) == \
        ("aa", "alpha", "Alpha", "01", 1000, 10.5, 20.25)


def test_population_is_strict(spark):
    # Made-up dirty population fields.
    for text, want in [("12.5", None), ("abc", None), ("1e3", None), ("NaN", None), (" 1200", None),
                       ("-5", -5), ("0", 0), ("-1", -1), ("+5", None), ("99999999999999999999", None)]:
        assert _one(spark, f"aa,x,X,01,{text},1.0,2.0").population == want, text


def test_coordinates_parse_decimal_only(spark):
    for text, want in [(" 12.5 ", 12.5), ("1e2", 100.0), ("-0.25", -0.25), ("NaN", None),
                       ("Infinity", None), ("1d", None), ("abc", None), ("1e999", None), ("", None),
                       (".5", 0.5), ("5.", 5.0), ("1 2", None)]:
        assert _one(spark, f"aa,x,X,01,5,{text},0.0").latitude == want, text


def test_short_long_and_blank_lines(spark):
    short = _one(spark, "aa,x,X,01,5,1.0")
    assert short.longitude is None and short.latitude == 1.0
    long_ = _one(spark, 'aa,x,"X, the city",01,5,1.0,2.0')
    assert long_.accent_city == '"X' and long_.region == ' the city"'
    assert (long_.population, long_.latitude, long_.longitude) == (1, 5.0, 1.0)
    blank = _one(spark, "")
    assert blank.country is None and blank.city is None and blank.longitude is None
    commas = _one(spark, ",,,,,,")
    assert all(getattr(commas, c) is None for c in ("country", "city", "population", "longitude"))


def test_carriage_return_and_spaces(spark):
    r = _one(spark, "aa,alpha ,Alpha,01,10,1.0,2.0\r")
    assert r.city == "alpha " and r.longitude == 2.0
    r2 = _one(spark, "aa,x,X,01,10,1.0,2.0\r\r")
    assert r2.longitude == 2.0  # the second CR stays and counts as surrounding space


def test_latest_copy_wins_and_header_skipped(spark):
    old = city_lines_df(spark, ["aa,old,Old,01,1,1.0,1.0"], landed_at=T0)
    new = city_lines_df(spark, ["aa,new,New,01,2,1.0,1.0"], landed_at=T0 + dt.timedelta(days=2))
    twice = city_lines_df(spark, ["aa,new,New,01,2,1.0,1.0"], landed_at=T0 + dt.timedelta(days=2))
    rows = parse_city_records(old.unionByName(new).unionByName(twice)).collect()
    assert [(r.line_no, r.city) for r in rows] == [(2, "new")]


def test_regions_keep_case_and_commas(spark):
    rows = parse_region_records(region_lines_df(spark, ["AA,01,North ", "bb,a1,Coast, the", "CC,,"])).collect()
    assert [(r.country, r.region, r.region_name) for r in rows] == [
        ("AA", "01", "North "), ("bb", "a1", "Coast"), ("CC", None, None)]
