"""parley: collaboration analytics on Spark.

Permission-aware search, timelines, directory and invitation reports,
validated bulk ingestion, integrity audits, cascading erasure and live feeds
over team-messaging tables, as DataFrame and Structured Streaming jobs.

Start with :mod:`parley.plans.jobs` (ready-made jobs of ``(spark, root)``) or
the operators in :mod:`parley.operators`, which take DataFrames.
"""

__version__ = "0.1.0"
