"""A typed city table that daily runs keep current, parsing only what was newly delivered.

Layout: ``data/<run>`` holds typed records as Parquet, ``versions/<run>`` says for every source file
which delivery is held and in which data files, and ``log`` has a row per file and run.  A run writes
the new deliveries' records, together with the other records of every data file that held replaced
ones; all other data files stay as they are.  A small file then names the new version, so a reader
sees one version or the next.

Replaced data files stay for one more run, so that readers finish on the version they opened.  Then
they are deleted if the same :class:`CityTable` wrote them; files of an earlier process are listed by
:meth:`CityTable.unused_files`, for the store's own clean-up.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.sources import filesystem
from citylens.sources.city_lines import CITY_LINES_SCHEMA, parse_single_delivery

VERSION = "file_path string, landed_at timestamp, part string, records bigint"
LOG = "run_date date, file_path string, landed_at timestamp, records bigint, replaced bigint, total bigint"


class CityTable:
    """Typed records of the latest delivery of every city file, under ``folder``.

    ``parse`` turns raw line rows, of one delivery per file, into the table's rows, which keep
    ``file_path`` and are best gathered by it.
    """

    def __init__(self, spark: SparkSession, folder: str, parse: Callable[[DataFrame], DataFrame] = parse_single_delivery):
        self.spark, self.folder, self.parse = spark, folder.rstrip("/"), parse
        self.schema = parse(spark.createDataFrame([], CITY_LINES_SCHEMA)).schema
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def files(self) -> DataFrame:
        """The current version: deliveries held, their data files, and the records in each."""
        version = filesystem.published(f"{self.folder}/current")
        if version is None:
            return self.spark.createDataFrame([], VERSION)
        return self.spark.read.schema(VERSION).parquet(version)

    def _parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/data/{p}" for p in parts])

    def read(self) -> DataFrame:
        """The records of the current version; later runs do not change them."""
        return self._parts([r.part for r in self.files().where("part is not null").select("part").distinct().collect()])

    def unused_files(self) -> list[str]:
        """Data files that the current version does not name."""
        used = {r.part for r in self.files().select("part").distinct().collect()}
        stored = filesystem.list_files(f"{self.folder}/data", ".parquet")
        return sorted(p for p in stored if "/".join(p.rsplit("/", 2)[-2:]) not in used)

    def refresh(self, lines: DataFrame, run_date: dt.date | None = None) -> bool:
        """Take in the deliveries in ``lines`` that are newer than those held; False if there are none."""
        run = uuid.uuid4().hex
        held = self.files()
        before = held.groupBy("file_path").agg(F.max("landed_at").alias("held_at"), F.sum("records").alias("replaced"))
        (lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at")).join(before, "file_path", "left")
         .where("held_at is null or held_at < landed_at").drop("held_at").write.parquet(f"{self.folder}/runs/{run}"))
        new = self.spark.read.parquet(f"{self.folder}/runs/{run}")
        if new.isEmpty():
            return False
        stale = held.join(new, "file_path", "left_semi").where("part is not null").select("part").distinct()
        stale_parts = [r.part for r in stale.collect()]
        rows = self.parse(lines.join(new.select("file_path", "landed_at"), ["file_path", "landed_at"], "left_semi"))
        if stale_parts:
            beside = self._parts(stale_parts).join(new, "file_path", "left_anti")
            rows = rows.unionByName(beside.hint("rebalance", "file_path"))
        rows.write.parquet(f"{self.folder}/data/{run}")
        self._publish(run, held, new, stale, run_date)
        self._made.add(run)
        self._clear(stale_parts)
        return True

    def _publish(self, run: str, held: DataFrame, new: DataFrame, stale: DataFrame, run_date: dt.date | None) -> None:
        written = self.spark.read.schema(self.schema).parquet(f"{self.folder}/data/{run}").groupBy(
            "file_path", F.concat(F.lit(f"{run}/"), "_metadata.file_name").alias("part")).agg(F.count("*").alias("records"))
        others = held.join(new, "file_path", "left_anti")
        moved = others.join(stale, "part", "left_semi").select("file_path", "landed_at").distinct()
        placed = new.select("file_path", "landed_at").union(moved).join(written, "file_path", "left").fillna(0, ["records"])
        version = f"{self.folder}/versions/{run}"
        others.join(stale, "part", "left_anti").unionByName(placed).select(
            "file_path", "landed_at", "part", "records").write.parquet(version)
        now = self.spark.read.schema(VERSION).parquet(version)
        total = now.agg(F.sum("records")).first()[0]
        taken = now.groupBy("file_path").agg(F.sum("records").alias("records"))
        (new.join(taken, "file_path").select(
            F.lit(run_date).cast("date").alias("run_date"), "file_path", "landed_at", "records",
            F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced"), F.lit(total).cast("bigint").alias("total"))
         .write.mode("append").parquet(f"{self.folder}/log"))
        filesystem.publish(f"{self.folder}/current", version)

    def _clear(self, stale_parts: list[str]) -> None:
        """Delete what the run before replaced, if this object wrote it."""
        for part in self._replaced:
            if part.split("/")[0] in self._made:
                filesystem.remove_file(f"{self.folder}/data/{part}")
        self._replaced = stale_parts

    def log(self) -> DataFrame:
        """Every file that a run took in: its delivery, records, and the records these replaced."""
        return self.spark.read.schema(LOG).parquet(f"{self.folder}/log")


def refresh_daily(table: CityTable, lines: DataFrame) -> None:
    """One run per UTC day on which deliveries landed, each knowing only what landed by then."""
    day = F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int")
    for (number,) in lines.select(day.alias("day")).distinct().orderBy("day").collect():
        start, end = (F.timestamp_micros(F.lit(n * 86_400_000_000)) for n in (number, number + 1))
        table.refresh(lines.where((F.col("landed_at") >= start) & (F.col("landed_at") < end)),
                      dt.date(1970, 1, 1) + dt.timedelta(days=number))
