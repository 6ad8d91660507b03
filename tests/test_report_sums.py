"""Reports from partial sums equal those over all readings, however archives arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationlake.operators import conform, stations, validate
from stationlake.plans import from_tables, report_sums, reports
from tests.conftest import as_bag


def _tables(view):
    return {name: [tuple(row) for row in getattr(reports, name)(view).collect()] for name in report_sums.scheduled_reports()}


def _stored(sums):
    """The long report table, cut back into the single reports."""
    found = {name: [] for name in report_sums.scheduled_reports()}
    for row in report_sums.report_table(sums).orderBy("report", "position").collect():
        assert row.position == len(found[row.report]) + 1
        found[row.report].append(tuple(value for value in row[2:] if value is not None))
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_sums_give_the_same_reports(spark, request, tables):
    view = from_tables.open_view(spark, request.getfixturevalue(tables)).cache()
    want = _tables(view)
    # The time of a reading comes before its month in both forms.
    assert _stored(report_sums.sum_view(view)) == {name: [tuple(v for v in row if v is not None) for row in rows] for name, rows in want.items()}


def test_archives_in_any_order_repeated_and_replaced(spark, sf0001, tmp_path):
    history = from_tables.raw_history(spark, sf0001)
    dimension = stations.prepare_stations(from_tables.station_export(spark, sf0001))
    dates = sorted(row[0] for row in history.select("archive_date").distinct().collect())[:3]
    path = str(tmp_path / "sums")

    def arrive(date, rows):
        report_sums.replace_archive(spark, path, date, rows.where(F.col("archive_date") == date), dimension)

    arrive(dates[2], history)
    arrive(dates[0], history.where("bike_stands > 30"))
    arrive(dates[1], history)
    for date in (dates[1], dates[0]):
        arrive(date, history)
    of = lambda *kept: reports.report_view(validate.clean_history(conform.conform_history(
        history.where(F.col("archive_date").isin(*kept))), dimension))
    sums = report_sums.read_sums(spark, path)
    assert as_bag(report_sums.report_table(sums).collect()) == as_bag(report_sums.report_table(report_sums.sum_view(of(*dates))).collect())
    # Replaced by an archive without a valid reading.
    arrive(dates[0], history.where("station_id < 0"))
    sums = report_sums.read_sums(spark, path)
    assert as_bag(report_sums.report_table(sums).collect()) == as_bag(report_sums.report_table(report_sums.sum_view(of(*dates[1:]))).collect())
