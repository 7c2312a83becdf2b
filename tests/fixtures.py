"""Small hand-made inputs.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

HEADER = "Country,City,AccentCity,Region,Population,Latitude,Longitude"

CITY_LINES = [
    "aa,alpha,Alpha,01,1000,10.5,20.25",
    "aa,beta,Beta,01,999,11.0,21.0",
    "aa,gamma,Gamma,02,,12.0,22.0",
    "aa,delta,Delta,a3,50000,13.0,23.0",
    "bb,echo,Echo,01,50000,-5.0,100.0",
    "bb,echo,Echo,01,50000,-5.0,100.0",
    "bb,,Nameless,01,7,0.0,0.0",
    "bb,zero,Zero,09,0,1.0,1.0",
    "cc,foxtrot,Foxtrot,01,2000000,40.0,-3.0",
]

REGION_LINES = ["AA,01,North", "AA,02,South", "AA,A3,East", "bb,01,Coast", "DD,01,Nowhere"]

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def city_lines_df(spark, lines, file_path="cities/f1.txt", landed_at=T0, header=True):
    rows = []
    body = ([HEADER] if header else []) + list(lines)
    for i, line in enumerate(body, start=1):
        rows.append((file_path, i, line, T0, landed_at))
    return spark.createDataFrame(
        rows, "file_path string, line_no bigint, line string, written_at timestamp, landed_at timestamp")


def region_lines_df(spark, lines, file_path="regions/r.txt"):
    return spark.createDataFrame([(file_path, i, line) for i, line in enumerate(lines, start=1)],
                                 "file_path string, line_no bigint, line string")
