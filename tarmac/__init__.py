"""Travel analytics on Spark.

Three families of jobs, all DataFrame-in, DataFrame-out:

* flights: clean raw flight records (two cleaning profiles), derive model features,
  and tune, compare and evaluate linear models of arrival delay with MLlib;
* bookings: clean hotel reservations and summarise them as calendar demand,
  category trends and the relation between lead time and length of stay;
* coordinates: cluster points by latitude and longitude and compare scores per cluster.

Sub-packages: ``sources`` (tables, CSV ingest, sinks), ``functions`` (column
expressions), ``operators`` (transformations and aggregations), ``plans`` (whole
jobs and the named queries) and ``streaming`` (incremental versions of the jobs).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
