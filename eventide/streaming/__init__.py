"""Structured Streaming sources, sinks and stream jobs.

Transports are parameters.  ``fmt="kafka"`` / ``fmt="eventhubs"`` use the
Spark connectors (which must be on the classpath); ``fmt="parquet"`` reads or
writes Parquet file streams with the same columns, which is how the jobs run
where no broker exists.  Every query is checkpointed, so a restart resumes
from the last completed micro-batch.
"""
