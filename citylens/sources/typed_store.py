"""Parse once, read many times: a typed table of the latest data lines.

Choosing the lines that count is a shuffle of the raw line table, and parsing is the costliest
per-row work; every city job needs both.  The first job over an input stores the result as a
:class:`CityTable` under the checkpoint root, named by the input folder and a digest of the parsing
code; later jobs (in this or any other session) read that table.  Beside it stands which input files
it was made from: files added since then are read on their own, and only their deliveries are
parsed.  If an input file changed or went away, the table is made anew.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.session import checkpoint_root
from citylens.sources import filesystem
from citylens.sources.city_table import CityTable
from citylens.sources.city_lines import CITY_RECORD_COLUMNS, data_line_text, parse_fields, single_lines

_PARSING_SOURCES = ("city_lines.py", "city_table.py", "../functions/parsing.py", "typed_store.py")

#: Data of the versions read so far in this process; a version never changes.
_READ: dict[tuple[int, str], DataFrame] = {}


def code_digest(sources=_PARSING_SOURCES) -> str:
    """Digest of the given package sources (paths relative to this folder), so that a
    result computed by other code is never reused."""
    import citylens

    here = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1(citylens.__version__.encode())
    for rel in sources:
        try:
            with open(os.path.normpath(os.path.join(here, rel)), "rb") as f:
                h.update(f.read())
        except OSError:  # imported from an archive: the package version alone identifies it
            pass
    return h.hexdigest()


def build_typed_lines(lines: DataFrame) -> DataFrame:
    """Every data line of ``lines``, one delivery per file, with its text (CR removed) and parsed fields."""
    single = single_lines(lines).withColumn("line", data_line_text())
    return parse_fields(single, raw_coordinates=True, keep=["line"], strip_cr=False)


def _bring_up_to_date(spark: SparkSession, source: str, state: str, inputs: dict[str, str]) -> str:
    """Parse what ``inputs`` has more than the published state, and return the table's folder."""
    found = filesystem.published(state)
    known = json.loads(filesystem.read_text(found)) if found else None
    if known and known["inputs"] == inputs:
        return known["table"]
    added = [name for name in inputs if known and name not in known["inputs"]]
    table = None
    if known and all(inputs.get(name) == mark for name, mark in known["inputs"].items()):
        table = CityTable(spark, known["table"], build_typed_lines)
        lines = spark.read.parquet(*[source + name for name in added])
        # A delivery that an earlier input file began cannot be told from this one alone.
        if lines.join(table.files(), ["file_path", "landed_at"], "left_semi").isEmpty():
            table.refresh(lines)
        else:
            table = None
    if table is None:
        table = CityTable(spark, f"{state}-{uuid.uuid4().hex[:12]}", build_typed_lines)
        table.refresh(spark.read.parquet(source))
    filesystem.publish_text(state, json.dumps({"inputs": inputs, "table": table.folder}))
    return table.folder


def typed_city_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table for ``data_dir``'s city lines, brought up to date on use."""
    source = f"{data_dir.rstrip('/')}/city_lines.parquet"
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(f"{where}|{code_digest()}".encode()).hexdigest()
    state = f"{checkpoint_root(spark)}/citylens/typed/city-records-{key[:24]}"
    folder = _bring_up_to_date(spark, source, state, filesystem.file_marks(source))
    version = id(spark), filesystem.published(f"{folder}/current") or folder
    if version not in _READ:
        _READ[version] = CityTable(spark, folder, build_typed_lines).read()
    return _READ[version]


def stored_cities(spark: SparkSession, data_dir: str, *, raw_coordinates: bool = False) -> DataFrame:
    """City records (as ``parse_city_records`` returns them) from the typed table."""
    cols = CITY_RECORD_COLUMNS + (["latitude_text", "longitude_text"] if raw_coordinates else [])
    return typed_city_lines(spark, data_dir).select(*cols)


def stored_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest data lines (file_path, line_no, line with one CR removed) from the typed table."""
    return typed_city_lines(spark, data_dir).select("file_path", "line_no", F.col("line"))
