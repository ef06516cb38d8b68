"""foldwise: distributed feature preparation, cross-validation and model comparison on Spark.

Sub-packages:

* ``sources``   - reading the labelled tables, text scans, ingest jobs with quarantine, sinks.
* ``functions`` - column expressions (fold keys, losses, predictions, vector arithmetic).
* ``operators`` - DataFrame -> DataFrame building blocks (folds, scaling, neighbours,
  metrics, loss curves, the distributed trainer).
* ``plans``     - the named jobs, each a function ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
