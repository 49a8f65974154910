"""arenastat: Spark-native analytics over online-game match telemetry.

The package turns crawled match records (one nested record per match) into
match-length distributions, activity by local hour of the day and of the week,
champion pick and ban trends, ward placement summaries and the statistics that
compare them, all as DataFrame functions that run on any Spark cluster.

Layout:

* ``sources``   readers and writers: Parquet tables, JSON lines, tab-separated exports
* ``functions`` ``Column`` expressions: parsing lengths and end times, labels, rounding
* ``operators`` reusable DataFrame operators: unnesting, histograms, running totals,
                weighted statistics, the two-sample Kolmogorov-Smirnov test
* ``plans``     the named analyses, each a function of (spark, tables folder)
* ``streaming`` Structured Streaming jobs that keep results current as data arrives
"""

__version__ = "0.1.0"
