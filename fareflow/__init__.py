"""fareflow: ride-fare analytics on Spark.

Fits fare and fare-trend regression models on a ride history, keeps them in
a model store table, and applies them to a live JSON ride feed with
Structured Streaming.  Every job is a composition of DataFrame operators, so
the same code runs on a table and on a stream.

Sub-packages:

* ``functions`` - column expressions: text validation, JSON decoding, UTC
  calendar features.
* ``sources`` - readers for the ride history, the ride feed and the model
  store, with their accept/reject rules.
* ``operators`` - DataFrame to DataFrame steps: event-time windows,
  least-squares fits, scoring, watermark replay, quantiles.
* ``streaming`` - checkpointed Structured Streaming jobs and their sinks.
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
