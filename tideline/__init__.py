"""tideline: incremental event ingestion, cleaning, data quality and run monitoring on Spark.

The package loads JSON tracking events from a landing folder into a partitioned raw
("bronze") table, cleans them into a typed ("silver") table, splits that by application and
event type, and reports on volumes, campaigns, data quality and the pipelines' run log.

Every transform takes and returns DataFrames, so the same code serves batch jobs and
Structured Streaming queries; only the ingest and sink functions touch paths.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
