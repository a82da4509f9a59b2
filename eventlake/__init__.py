"""eventlake: Spark jobs for landed feeds of time-stamped, geolocated events.

The library loads crime-report and earthquake feeds that land as CSV files,
keeps day-partitioned Parquet tables and a daily summary current (in batch or
as a stream), adds place information from text or by a spatial join, and
answers the dashboard, audit and analysis questions asked of those tables.

Everything is expressed with the public DataFrame, SQL and Structured
Streaming APIs, so Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["schemas", "session"]
