"""The named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is a folder holding the Parquet tables ``ride_history``,
``ride_feed`` and ``model_store``.  Jobs that write (model saves, sinks,
checkpoints) do so in a fresh folder under the session's checkpoint
directory.
"""
