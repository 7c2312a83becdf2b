"""What each redelivery of a file changed against the delivery before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELIVERY = ["file_path", "landed_at"]


def deliveries(city_lines: DataFrame) -> DataFrame:
    """Per delivery: number of lines and when the file was delivered before and after."""
    by_time = Window.partitionBy("file_path").orderBy("landed_at")
    return (city_lines.groupBy(*DELIVERY).agg(F.count_distinct("line_no").alias("lines"))
            .withColumn("previous_landed_at", F.lag("landed_at").over(by_time))
            .withColumn("next_landed_at", F.lead("landed_at").over(by_time)))


def changed_lines(city_lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every line that a redelivery changed, added or removed.

    Columns: file_path, landed_at (of the redelivery), line_no, change, old_line, new_line.
    One carriage return at the end of a line is ignored.  Each line number is followed through
    the deliveries of its file, so that a long file is spread over many tasks; files delivered
    once are left out before that.
    """
    repeated = delivered.where("previous_landed_at IS NOT NULL OR next_landed_at IS NOT NULL").drop("lines")
    lines = (city_lines.select(*DELIVERY, "line_no", F.regexp_replace("line", "\r\\z", "").alias("line"))
             .join(repeated, DELIVERY).dropDuplicates([*DELIVERY, "line_no"]))
    through = Window.partitionBy("file_path", "line_no").orderBy("landed_at")
    followed = (lines.withColumn("before", F.lag(F.struct("landed_at", "line")).over(through))
                .withColumn("after", F.lead("landed_at").over(through)))
    was_there = F.col("before.landed_at").eqNullSafe(F.col("previous_landed_at"))
    arrived = followed.where(F.col("previous_landed_at").isNotNull()).select(
        *DELIVERY, "line_no", F.when(was_there, "changed").otherwise("added").alias("change"),
        F.when(was_there, F.col("before.line")).alias("old_line"), F.col("line").alias("new_line"),
    ).where("old_line IS DISTINCT FROM new_line")
    gone = followed.where(F.col("next_landed_at").isNotNull()
                          & ~F.col("after").eqNullSafe(F.col("next_landed_at"))).select(
        "file_path", F.col("next_landed_at").alias("landed_at"), "line_no", F.lit("removed").alias("change"),
        F.col("line").alias("old_line"), F.lit(None).cast("string").alias("new_line"))
    return arrived.unionByName(gone)


def redelivery_counts(delivered: DataFrame, changes: DataFrame) -> DataFrame:
    """Per redelivery: lines that stayed the same, changed, were added and were removed."""
    kinds = ["changed", "added", "removed"]
    counts = changes.groupBy(*DELIVERY).agg(*[F.count_if(F.col("change") == k).alias(k) for k in kinds])
    again = delivered.where("previous_landed_at IS NOT NULL").join(counts, DELIVERY, "left").fillna(0, kinds)
    return again.select(*DELIVERY, "previous_landed_at",
                        (F.col("lines") - F.col("changed") - F.col("added")).alias("same"), *kinds)
