"""quakelake: a Spark-native engine for GeoJSON event feeds.

It turns fetched feed documents (such as seismic catalogs) into flat records,
lands them as JSON lines in hour folders, infers and tracks their schema,
removes repeated deliveries, loads a warehouse table with semi-structured
columns, and watches the run log for failures, in batch or with Structured
Streaming.
"""

__all__ = ["session"]
