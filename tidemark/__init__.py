"""tidemark: event-time analytics over sensor and market feeds on Spark.

Jobs live in ``tidemark.plans`` (one function per job, taking a SparkSession
and the folder holding the tables); the building blocks are in ``sources``,
``functions``, ``operators``, ``sinks`` and ``streaming``.
"""
