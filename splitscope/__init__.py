"""splitscope: A/B-experiment and product-usage analytics as Spark DataFrame plans.

Layers, from the bottom up:

- ``schemas`` and ``functions``: declared table schemas and column expressions;
- ``sources``: typed readers, range scans and the store (day-partitioned appends,
  key-based upserts, checkpoints under ``spark.checkpoint.dir``);
- ``operators``: the computations, as functions of DataFrames;
- ``plans``: jobs over a dataset folder, one function of ``(spark, data_dir)`` per query,
  plus refreshes and backfills;
- ``streaming``: the same results maintained from file-source streams.
"""
