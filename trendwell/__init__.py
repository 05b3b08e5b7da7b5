"""Trend analytics over a stream of short public posts, on Spark.

``functions`` holds column expressions, ``sources`` the table and topic
readers and writers, ``operators`` the reusable DataFrame steps, ``plans``
the jobs, and ``streaming`` the Structured Streaming consumers and relay.
"""

__version__ = "0.1.0"
