"""Built-in queries. Each takes a SparkSession and the input data folder, and returns a DataFrame.

They use the settings in ``defaults``. Queries that store results write to a new folder under
``spark.checkpoint.dir``; call the jobs in ``tallycast.plans`` for custom settings and output paths.
"""
