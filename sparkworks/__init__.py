"""sparkworks: table, text, model, graph and stream analytics as Spark jobs.

Every public function takes and returns Spark DataFrames (or fitted
``pyspark.ml`` models) and builds its work from Spark SQL expressions, joins,
aggregations, windows and Structured Streaming, so the same code runs on a
laptop and on a cluster.

Sub-packages:

* ``sources``   -- readers and writers for text, delimited, JSON, LIBSVM and tuple files.
* ``functions`` -- column expressions for splitting, trimming, mapping and formatting text.
* ``operators`` -- table operators, ranking, graph algorithms, features, models and metrics.
* ``streaming`` -- Structured Streaming jobs: word counts per batch and window, running totals, ingest.
* ``plans``     -- named queries over the project's tables, one function ``(spark, data_dir)`` each.
"""

__version__ = "0.1.0"
