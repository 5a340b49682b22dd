"""sitepulse: web-traffic analytics for donation and ad sites on Apache Spark.

The library covers the whole path of a UI event:

* ``streaming`` subscribes to the event topics, decodes JSON records into the
  fixed 17-field event schema, lands them in marker-gated batches and sets bad
  records aside in a quarantine table;
* ``sinks`` organises committed landing batches into the event lake
  (partitioned by event type and day) and the order lake (by UTC order day),
  exactly once, and compacts lake partitions;
* ``operators`` and ``plans`` compute the daily traffic report (sessions, tab
  sessions, donations, registrations, confirmed registrations), the ad and
  link reports, audits, rollups and approximate summaries;
* ``sinks.report`` upserts report rows into a date-partitioned Parquet report
  or into a SQL table through one staged, set-based merge.

Every job takes its inputs as DataFrames or paths and returns DataFrames, so
Catalyst plans the work; nothing is collected to the driver.
"""

__version__ = "0.1.0"
