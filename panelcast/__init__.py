"""panelcast: daily sales-panel forecasting on Spark.

The library turns raw store x product daily sales into clean tables, calendar,
lag and windowed-mean features, baseline and boosted forecasts, backtests scored
with the item-weighted log error, and blended or compared submissions.

Layout:

* ``sources``   - table schemas, readers, writers and the batch ingest jobs.
* ``functions`` - column expressions: calendar attributes, sales transforms, metrics.
* ``operators`` - DataFrame -> DataFrame building blocks (panel, features, joins,
  aggregates, encoders, neighbours).
* ``plans``     - end-to-end jobs that read the tables and return one result each.
* ``streaming`` - Structured Streaming versions of the ingest and rollup jobs.
"""

__version__ = "0.1.0"
