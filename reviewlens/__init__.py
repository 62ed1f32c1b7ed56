"""Review sentiment analytics on Spark.

Clean and label product reviews, build TF-IDF features, train, tune and
compare classifiers with ``pyspark.ml``, score tables and streams with the
same transforms, and report on the prediction log.

Sub-packages:

* ``functions`` - column expressions (cleaners, labels, payload parsing)
* ``operators`` - DataFrame-to-DataFrame steps (corpus, reports, features, metrics)
* ``sources``   - file and topic readers and writers
* ``plans``     - model pipelines, training jobs and table-level jobs
* ``streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
