"""tafelwerk: statistical tables for business data, computed with Spark.

Every operator takes DataFrames and returns DataFrames. Subpackages:

* ``sources``    reading and writing tables (Parquet, delimited text, snapshots)
* ``functions``  column expressions (tail probabilities, calendar names, tokens)
* ``operators``  reusable building blocks (profiles, quantiles, levels, charts,
                 association tests, model evaluation, models, text)
* ``plans``      ready-made jobs over the business tables, one function per job,
                 each taking ``(spark, data_dir)``
* ``streaming``  incremental jobs that keep results current as records arrive
"""

__version__ = "0.1.0"
