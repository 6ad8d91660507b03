"""The scheduled reports from partial sums, kept up to date archive by archive.

All seven reports need only sums per reading time and per station.  Those of
each archive date are kept in a small table partitioned by date, so a new or
replaced archive is summed from its own rows, its partition is replaced, and
the reports are put together from the sums.  No other archive is read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.rounding import mean_2dp, percent_2dp
from stationlake.operators import conform, validate
from stationlake.plans.reports import MIN_OBSERVATIONS, report_view
from stationlake.sources import lake as io

STATIONS_IN_REPORT = 20

# Each row has the sums of a reading time or of a station.
SUMS = ("reading_time timestamp, station_id bigint, readings bigint, bikes bigint, capacity bigint, max_bikes int, "
        "max_capacity int, nearly_empty bigint, nearly_full bigint")


def sum_view(view: DataFrame) -> DataFrame:
    """Sums of the report view per reading time and per station, in one scan."""
    sets = view.groupingSets([["ts_utc"], ["station_id"]], "ts_utc", "station_id")
    return sets.agg(
        F.count("*").alias("readings"), F.sum("bikes").alias("bikes"), F.sum("capacity").alias("capacity"),
        F.max("bikes").alias("max_bikes"), F.max("capacity").alias("max_capacity"), F.count_if(F.col("bikes") <= 1).alias("nearly_empty"),
        F.count_if(F.col("bikes") >= F.col("capacity") - 1).alias("nearly_full")).withColumnRenamed("ts_utc", "reading_time")


def replace_archive(spark: SparkSession, sums_path: str, archive_date: str, rows: DataFrame, dimension: DataFrame) -> None:
    """Sum the raw history ``rows`` of one archive date and replace what the table holds for it.

    One row without sums is always written, so that an archive replaced by an
    empty one loses its old sums.
    """
    sums = sum_view(report_view(validate.clean_history(conform.conform_history(rows), dimension)))
    dated = sums.unionByName(spark.createDataFrame([(0,)], "readings bigint"), allowMissingColumns=True)
    (dated.withColumn("archive_date", F.lit(archive_date)).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("archive_date").parquet(sums_path))


def read_sums(spark: SparkSession, sums_path: str) -> DataFrame:
    return io.read_or_empty(spark, sums_path, spark.createDataFrame([], SUMS).schema)


def _means() -> list[Column]:
    return [mean_2dp(F.sum("bikes"), F.sum("readings")).alias("avg_bikes"),
            mean_2dp(F.sum("capacity"), F.sum("readings")).alias("avg_capacity")]


def _occupancy() -> Column:
    return percent_2dp(F.sum("bikes"), F.sum("capacity")).alias("occupancy_rate")


def _by_time(sums: DataFrame, *keys: Column) -> DataFrame:
    return sums.where("reading_time IS NOT NULL").groupBy(*keys)


def _stations(sums: DataFrame) -> DataFrame:
    return sums.where("station_id IS NOT NULL").groupBy("station_id").agg(
        mean_2dp(F.sum("bikes"), F.sum("readings")).alias("avg_bikes"), F.max("max_bikes").alias("max_bikes"),
        F.max("max_capacity").alias("capacity"), F.sum("readings").alias("observations"),
        F.sum("nearly_empty").alias("nearly_empty"), F.sum("nearly_full").alias("nearly_full"))


def _most_often(name: str) -> tuple[Callable[[DataFrame], DataFrame], list[Column]]:
    share = percent_2dp(F.col(name), F.col("observations")).alias(f"pct_{name}")
    return (lambda sums: _stations(sums).where(F.col("observations") > MIN_OBSERVATIONS)
            .select("station_id", "observations", name, share), [F.desc(f"pct_{name}"), F.col("station_id")])


def scheduled_reports() -> dict[str, tuple[Callable[[DataFrame], DataFrame], list[Column], int | None]]:
    """Each report as a function of the sums, its order, and its length if it has a fixed one."""
    month = [F.year("reading_time").alias("year"), F.month("reading_time").alias("month")]
    by_month, top = [F.col("year"), F.col("month")], STATIONS_IN_REPORT
    return {
        "average_bike": (lambda sums: _by_time(sums, F.col("reading_time").alias("year"), month[1]).agg(*_means()), by_month, None),
        "filling": (lambda sums: _by_time(sums, *month).agg(_occupancy()), by_month, None),
        "most_used_stations": (lambda sums: _stations(sums).select("station_id", "avg_bikes", "max_bikes", "capacity"),
                               [F.desc("avg_bikes"), F.col("station_id")], top),
        "most_empty_stations": (lambda sums: _stations(sums).select("station_id", "avg_bikes", "capacity"),
                                [F.col("avg_bikes"), F.col("station_id")], top),
        "almost_empty_stations": (*_most_often("nearly_empty"), top),
        "frequently_full_stations": (*_most_often("nearly_full"), top),
        "daily_usage": (lambda sums: _by_time(sums, F.hour("reading_time").alias("hour")).agg(*_means(), _occupancy()),
                        [F.col("hour")], None),
    }


def write_reports(sums: DataFrame, report_folder: Callable[[str], str]) -> DataFrame:
    """Write every scheduled report as CSV and return ``report, rows``, in order.

    Only ``average_bike``, with a row for each reading time, can outgrow one file.
    """
    times = sums.where("reading_time IS NOT NULL").count()
    written = []
    for name, (report, order, length) in scheduled_reports().items():
        rows = report(sums).orderBy(*order)
        rows = rows.limit(length) if length else rows
        one_file = name != "average_bike" or times <= io.ROWS_PER_REPORT_FILE
        written.append((name, io.write_report_csv(rows, report_folder(name), one_file)))
    return sums.sparkSession.createDataFrame(written, "report string, rows bigint")


REPORT_TABLE = ("reading_time timestamp, year int, month int, hour int, station_id bigint, avg_bikes double, avg_capacity double, "
                "occupancy_rate double, max_bikes int, capacity int, observations bigint, nearly_empty bigint, "
                "pct_nearly_empty double, nearly_full bigint, pct_nearly_full double")


def report_table(sums: DataFrame) -> DataFrame:
    """All scheduled reports in one table: ``report``, ``position`` and the columns of each.

    The timestamp that ``average_bike`` calls its year is in ``reading_time``.
    Its many rows are numbered within each day, after those of the days before.
    """
    found = sums.sparkSession.createDataFrame([], f"report string, position bigint, {REPORT_TABLE}")
    for name, (report, order, length) in scheduled_reports().items():
        rows = report(sums)
        if name == "average_bike":
            rows = rows.withColumnRenamed("year", "reading_time").withColumn("day", F.to_date("reading_time"))
            days = rows.groupBy("day").agg(F.count("*").alias("rows"))
            before = F.coalesce(F.sum("rows").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            in_day = F.row_number().over(Window.partitionBy("day").orderBy("reading_time"))
            rows = rows.join(days.select("day", before.alias("before")), "day").withColumn("position", F.col("before") + in_day).drop("day", "before")
        else:
            rows = (rows.orderBy(*order).limit(length) if length else rows).withColumn("position", F.row_number().over(Window.orderBy(*order)))
        found = found.unionByName(rows.withColumns({"report": F.lit(name), "position": F.col("position").cast("long")}), allowMissingColumns=True)
    return found
