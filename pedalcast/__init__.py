"""pedalcast: hourly bike-share demand analytics and forecasting on Spark.

The package turns landed trip records and hourly weather into a partitioned
history of hourly station demand, reports on that history, builds calendar,
weather and lag features, trains a boosted-tree model with Spark MLlib and
scores what-if scenarios for every station.

Layout:

* ``functions`` - column expressions shared by batch and streaming code.
* ``sources`` - readers for landed inputs (trip CSV lines and archives,
  weather responses) and the partitioned demand history store.
* ``operators`` - DataFrame-to-DataFrame transformations.
* ``plans`` - jobs that read a data folder, compose operators and write.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
