"""stationlake: a bike-share station-availability lake built on Spark.

The package turns raw station feeds (monthly gzip JSON archives, live
API polls, a station-status topic and the station export) into one
validated, partitioned table of readings, and reports on occupancy and
on stations that run empty or full.  Every job is a DataFrame, Spark SQL
or Structured Streaming plan; paths and formats are parameters.
"""

__all__ = ["session", "schemas"]
