"""Railway timetable analytics on Spark.

The package turns landed timetable feeds (planned and changed stops, one row
per ``<s>`` element of each fetched XML file), a station catalogue and a manual
name-override list into datasets and reports: movements with delays, enriched
stop messages, delay and peak-traffic reports, station name matching, a
station network with routes, a star schema with data-quality checks, and
streaming versions of the main loaders.

Every operator is a plain function from DataFrames to DataFrames.  Operators
never create a session and never collect a table to the driver; paths are
arguments.  Jobs in :mod:`railspark.plans` and :mod:`railspark.streaming`
take ``(spark, root)`` and compose readers, operators and sinks.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "schemas", "sources", "streaming", "workspace"]
