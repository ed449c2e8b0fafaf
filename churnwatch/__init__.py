"""churnwatch: customer-churn analytics on Spark.

From raw customer, ticket and label tables to a monitored model: keyed feature
tables, training sets, boosted-tree and linear classifiers, evaluation and
explanation, batch and streaming scoring, and per-window profiles, drift tests,
quality metrics and alerts over the inference log.  Every step is DataFrame,
``pyspark.ml`` or Structured Streaming work.
"""

__version__ = "0.1.0"
