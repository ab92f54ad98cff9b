"""linkpulse: event-time window analytics over keyed link status reports on Spark.

Batch jobs take DataFrames read from the report, poll and result topics and
return DataFrames; streaming jobs wrap the same logic in Structured Streaming
queries with checkpoints. Everything runs as Spark SQL expressions; the only
Python that runs inside tasks is in the streaming merge steps.
"""

__all__ = ["schemas", "session"]
