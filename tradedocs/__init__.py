"""tradedocs: turn trade-finance mail (letters of credit) into tables with Spark.

The package is a set of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions that compose with ``DataFrame.transform``:

* ``sources``   read mail tables, drop folders and archives; decode bytes; write sinks.
* ``functions`` text, tariff, date and amount expressions used by the layouts.
* ``operators`` routing, de-duplication, the layout rule engine, quality split,
  typing, reports and analytics.
* ``plans``     the batch run from mail to records, rejects and the report, and
  one job per report or table.
* ``streaming`` incremental ingestion with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
