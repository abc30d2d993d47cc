"""eventloom: keyed event-stream processing on Spark.

Raw topic dumps (key, value, topic, partition, offset, timestamp) are decoded
under a strict JSON rule, filtered, re-keyed and joined on a key within an
event-time band.  The same DataFrame functions serve batch backfills and
checkpointed Structured Streaming jobs.
"""

__version__ = "0.1.0"
