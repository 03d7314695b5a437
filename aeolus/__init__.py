"""Spark-native analytics for wind power, weather forecasts and electricity load.

Subpackages:

* ``sources``   -- readers and writers: table folders, landed forecast files,
  the weather topic, load CSV, report and extract sinks, forecast fetching.
* ``functions`` -- column expressions: payload parsing, time text, power clamp.
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``ml``        -- the wind-power model and the per-series load forecaster.
* ``streaming`` -- Structured Streaming jobs with checkpointed file sinks.
* ``plans``     -- ready-to-run jobs over a folder of tables, one function per
  report, each taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
