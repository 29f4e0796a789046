"""Table maintenance jobs: catalog registration, SQL, de-duplication, upserts,
incident-state merges, compaction, date partitioning and decode quarantine.

Jobs that change a table in place register it in the catalog over its data and swap
its location to a newly written version (``sources.tables``); the data folder's own
files are never modified.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEED_NAMES, FEED_SCHEMAS
from fleetlake.functions.codec import decode_messages
from fleetlake.functions.geo import position
from fleetlake.operators import incidents, maintenance
from fleetlake.operators.messages import classify_messages
from fleetlake.operators.quality import table_summary
from fleetlake.plans.jobs import run_all
from fleetlake.session import join_path, new_work_dir, use_utc
from fleetlake.sources import catalog, device_store, tables
from fleetlake.sources.clustering import write_clustered
from fleetlake.sources.lake import BACKLOG_TABLE, read_table, table_path
from fleetlake.streaming.landing import decode_feed

# Highest message offset folded into a state, per topic partition.
APPLIED_SCHEMA = "topic string, partition int, max_offset bigint"
INCIDENT_STATE = "incident_state"

# Ad-hoc SQL answered by ``lake_sql_scan`` when none is given: readings, devices and
# time range of every registered feed, by name.
DEFAULT_SCAN_SQL = """
SELECT 'vehicle_data' AS feed, COUNT(*) AS readings, COUNT(DISTINCT deviceId) AS devices,
       MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp FROM vehicle_data
UNION ALL SELECT 'gps_data', COUNT(*), COUNT(DISTINCT deviceId), MIN(timestamp), MAX(timestamp) FROM gps_data
UNION ALL SELECT 'traffic_data', COUNT(*), COUNT(DISTINCT deviceId), MIN(timestamp), MAX(timestamp) FROM traffic_data
UNION ALL SELECT 'weather_data', COUNT(*), COUNT(DISTINCT deviceId), MIN(timestamp), MAX(timestamp) FROM weather_data
UNION ALL SELECT 'emergency_data', COUNT(*), COUNT(DISTINCT deviceId), MIN(timestamp), MAX(timestamp) FROM emergency_data
"""


def register_data_folder(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the five feed tables of a data folder by feed name."""
    use_utc(spark)
    return catalog.register_feeds(spark, {f: table_path(data_dir, f) for f in FEED_NAMES})


def lake_catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five feed tables by name and report rows, ids and time range of each."""
    names = register_data_folder(spark, data_dir)
    catalog.refresh(spark, names)
    return reduce(DataFrame.unionByName, [table_summary(spark.table(n), n) for n in names])


def lake_sql_scan(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SCAN_SQL) -> DataFrame:
    """Answer SQL text over the feed tables registered by name."""
    register_data_folder(spark, data_dir)
    return catalog.sql(spark, sql)


def dedupe_feed_by_id(spark: SparkSession, data_dir: str, table: str = "vehicle_data") -> DataFrame:
    """One row per record id of a landed table, the latest by event time."""
    use_utc(spark)
    return maintenance.dedupe_by_id(read_table(spark, data_dir, table))


def _incoming_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emergency topic's messages decoded, with broker time and offset for ordering."""
    backlog = read_table(spark, data_dir, BACKLOG_TABLE).where(F.col("topic") == "emergency_data")
    renamed = backlog.select(F.col("timestamp").alias("_broker"), F.col("offset").alias("_offset"), "value")
    return decode_messages(renamed, FEED_SCHEMAS["emergency_data"], keep=("_broker", "_offset"))


def upsert_feed_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the emergency topic's decoded messages into the emergency table by id.

    The table is registered over its data, the merged rows are written as a new version
    and the table is swapped to it; rerunning with the same messages gives the same rows."""
    use_utc(spark)
    name = catalog.register_table(spark, "emergency_data", table_path(data_dir, "emergency_data"))
    columns = FEED_SCHEMAS["emergency_data"].fieldNames()
    incoming = maintenance.latest_by_id(_incoming_emergency(spark, data_dir), ["_broker", "_offset"], columns)
    merged = maintenance.upsert_by_id(spark.table(name), incoming)
    tables.rewrite(spark, name, merged, catalog.versions_root(spark, name))
    return spark.table(name)


def merge_incident_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the emergency topic's reports into the incident state built from landed reports.

    The state is a mergeable aggregate (count, first, last, latest report), so the new
    reports are aggregated on their own and combined with the stored state per incident.
    It is kept in the registered table ``incident_state``, built by the first call for a
    data folder. Messages already folded in are recorded in the same version as the state,
    so a rerun with the same messages changes nothing."""
    use_utc(spark)
    source, root = table_path(data_dir, "emergency_data"), catalog.versions_root(spark, INCIDENT_STATE)
    if catalog.source_of(spark, INCIDENT_STATE) != source:
        first = tables.new_version_dir(root)
        incidents.incident_state_parts(read_table(spark, data_dir, "emergency_data")).write.parquet(join_path(first, "state"))
        spark.createDataFrame([], APPLIED_SCHEMA).write.parquet(join_path(first, "applied"))
        catalog.register_table(spark, INCIDENT_STATE, join_path(first, "state"), source=source)

    version = tables.location(spark, INCIDENT_STATE).removesuffix("/state")
    backlog = read_table(spark, data_dir, BACKLOG_TABLE).where(F.col("topic") == "emergency_data")
    current = fold_incident_messages(spark, version, backlog, root)
    if current != version:
        tables.swap_location(spark, INCIDENT_STATE, join_path(current, "state"))
    return incidents.state_view(spark.table(INCIDENT_STATE))


def fold_incident_messages(spark: SparkSession, version: str, backlog: DataFrame, state_root: str) -> str:
    """Fold emergency messages not yet applied into the state of ``version``; write and
    return the next version, or ``version`` itself if there is none to apply.

    Offsets only grow within a topic partition, so what has been applied is recorded as
    the highest offset applied per (topic, partition), stored in the same version as the
    state: one small row per partition, however many messages have been folded in."""
    applied = spark.read.schema(APPLIED_SCHEMA).parquet(join_path(version, "applied"))
    # One row per topic partition, a count the broker fixes (thousands at most), so the
    # table is broadcast and the messages are filtered where they are read, never
    # shuffled by partition (one busy partition may hold much of the topic).
    fresh = (backlog.join(F.broadcast(applied), ["topic", "partition"], "left")
             .where(F.col("max_offset").isNull() | (F.col("offset") > F.col("max_offset")))
             .drop("max_offset"))
    if fresh.isEmpty():
        return version
    reports = decode_messages(fresh, FEED_SCHEMAS["emergency_data"], keep=("topic", "partition", "offset"))
    parts = incidents.incident_state_parts(reports)
    state = spark.read.parquet(join_path(version, "state"))
    merged = incidents.merge_state_parts(state.unionByName(parts))
    nxt = tables.new_version_dir(state_root)
    merged.write.parquet(join_path(nxt, "state"))
    high = (applied.unionByName(fresh.groupBy("topic", "partition").agg(F.max("offset").alias("max_offset")))
            .groupBy("topic", "partition").agg(F.max("max_offset").alias("max_offset")))
    high.write.parquet(join_path(nxt, "applied"))
    return nxt


def erase_device_records(spark: SparkSession, data_dir: str, devices: tuple[str, ...] = ("dev-0000001",)) -> DataFrame:
    """Erase the location history of ``devices`` from all five feeds for good; rows erased and kept per feed.

    The feeds are kept in tables ``<feed>_by_device``, made from the landed ones by the first
    call. The landed tables themselves belong to the landing jobs and are not changed."""
    use_utc(spark)

    def erase(feed: str):
        def run() -> tuple[str, int, int]:
            name = device_store.store_by_device(spark, f"{feed}_by_device", read_table(spark, data_dir, feed), table_path(data_dir, feed))
            return feed, *device_store.erase_devices(spark, name, list(devices))
        return run

    return spark.createDataFrame(run_all([erase(feed) for feed in FEED_NAMES]), "feed string, rows_erased bigint, rows_kept bigint")


def compact_landed_table(spark: SparkSession, data_dir: str, table: str = "vehicle_data") -> DataFrame:
    """Rewrite a landed table into few large files and swap readers to them at once."""
    use_utc(spark)
    name = catalog.register_table(spark, table, table_path(data_dir, table))
    tables.compact(spark, name, catalog.versions_root(spark, name))
    return spark.table(name)


def partitioned_landing_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each feed partitioned by UTC event date; report rows per feed and date.

    Each task sorts its own rows by date and writes one file per date it holds (no
    shuffle, so a busy day is spread over every task); files are capped in rows."""
    use_utc(spark)
    root = join_path(new_work_dir(spark, "by-date"), "tables")

    def copy(feed: str):
        return lambda: (read_table(spark, data_dir, feed).withColumn("event_date", F.to_date("timestamp"))
                        .sortWithinPartitions("event_date")
                        .write.option("maxRecordsPerFile", 5_000_000).partitionBy("event_date")
                        .parquet(join_path(root, feed)))

    run_all([copy(feed) for feed in FEED_NAMES])
    reports = [spark.read.parquet(join_path(root, feed)).groupBy("event_date")
               .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "event_date", "rows")
               for feed in FEED_NAMES]
    return reduce(DataFrame.unionByName, reports)


def clustered_landing(spark: SparkSession, data_dir: str, least_files: int = 32) -> DataFrame:
    """Write the four feeds that have positions anew, laid out by place and time; their rows with the positions as numbers.

    Each table has files of the usual size, but at least ``least_files``, so that a search can pass over most."""
    use_utc(spark)
    root = join_path(new_work_dir(spark, "by-place"), "tables")
    placed = [feed for feed in FEED_NAMES if "location" in FEED_SCHEMAS[feed].fieldNames()]

    def write(feed: str):
        rows = read_table(spark, data_dir, feed).withColumn("_pos", position("location"))
        rows = rows.withColumns({"latitude": F.col("_pos.lat"), "longitude": F.col("_pos.lon")}).drop("_pos")
        files = max(least_files, tables.files_for(spark, table_path(data_dir, feed)))
        return lambda: write_clustered(rows, join_path(root, feed), files)

    run_all([write(feed) for feed in placed])
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(join_path(root, feed)).select(F.lit(feed).alias("feed"), "id", "deviceId", "timestamp", "latitude", "longitude")
        for feed in placed])


def decode_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid messages in their feed tables and invalid ones, with the reason, in a
    quarantine table; return the quarantine.

    The backlog is classified once and persisted (memory, spilling to disk); once the
    cache is filled, the six outputs are written from it concurrently."""
    use_utc(spark)
    work = new_work_dir(spark, "quarantine")
    classified = classify_messages(read_table(spark, data_dir, BACKLOG_TABLE)).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine = join_path(work, "quarantine")

    def land(feed: str):
        return lambda: decode_feed(classified.where(F.col("reason").isNull()), feed).write.parquet(
            join_path(work, "tables", feed))

    def divert():
        classified.where(F.col("reason").isNotNull()).write.parquet(quarantine)

    try:
        classified.count()  # fill the cache once, before the writers share it
        run_all([land(feed) for feed in FEED_NAMES] + [divert], max_workers=6)
    finally:
        classified.unpersist()
    return spark.read.parquet(quarantine).select("topic", "partition", "offset", "reason")
