"""Vehicle and road-side telemetry on Spark.

Five JSON feeds (vehicle, GPS, traffic camera, weather, emergency) are decoded from a
topic backlog, landed as checkpointed Parquet tables with Structured Streaming, and
analysed with DataFrame / SQL operators: speeds, incidents, weather against traffic,
device tracks, sessions and data quality.

Layout:

- ``feeds``       the five feed schemas, the single registry every module uses
- ``session``     session settings (UTC) and the shared work folder
- ``functions``   column expressions: JSON codec, positions and great-circle geometry
- ``sources``     the topic envelope transport, landed tables and the catalog
- ``operators``   batch DataFrame -> DataFrame operators
- ``streaming``   Structured Streaming jobs: landing, windows, de-duplication, joins, state
- ``plans``       runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
"""

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS, feed_schema

__all__ = ["FEED_NAMES", "FEED_SCHEMAS", "feed_schema"]
