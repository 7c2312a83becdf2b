"""Recovery of quarantined lines.  All lines are made up for the test."""

from citylens.operators.repair import repair_lines

LINES = {
    "aa,name,Name, the, old,01,12,1.5,2.5": ("aa", "name", "Name, the, old", "01", 12, 1.5, 2.5),
    "aa,name,Name,01,12,1.5,2.5,checked by hand,": ("aa", "name", "Name", "01", 12, 1.5, 2.5),
    " aa , name ,\"Name\",,, 1.5 ,2.5,": ("aa", "name", "\"Name\"", None, None, 1.5, 2.5),
    "aa,name, ,01, 12 ,1.5,2.5": ("aa", "name", None, "01", 12, 1.5, 2.5),
    "aa,name,Name,01,12,1.5,2.5,remark,7": None,
    "aa,name,Name,01,12,1.5": None,
    "aa,name,Name,01,12,91,2.5": None,
    "aa,name,Name,01,1.2,1.5,2.5": None,
    "aa,name,Name,01,99999999999999999999,1.5,2.5": None,
    "aa,name,Name,011,12,1.5,2.5": None,
    "aaa,name,Name,01,12,1.5,2.5": None,
    "aa, ,Name,01,12,1.5,2.5": None,
    "aa,name,Name,01,12,NaN,2.5": None,
    "": None,
}


def test_readings_of_a_line(spark):
    rows = [("f", i, "other", line) for i, line in enumerate(LINES)] + [("f", 99, "ok", "aa,name,Name,01,12,1.5,2.5")]
    repaired = repair_lines(spark.createDataFrame(rows, "file_path string, line_no long, reason string, line string"))
    got = {r.line: tuple(r)[4:11] if r.repaired else None for r in repaired.collect()}
    assert got == LINES
