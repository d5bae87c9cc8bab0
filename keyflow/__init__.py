"""keyflow: keyed event-stream processing on Apache Spark.

Decode topic payloads as their schemas evolve, raise rule alerts, keep
latest-value tables and changelogs, enrich events from keyed tables (also as
of each event's time), aggregate over event-time windows and load results
into archives, document collections and relational tables, on batch reads of
topic archives and on Structured Streaming alike.
"""

__version__ = "0.1.0"
