"""Batch reports over the landed feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import cameras, devices, geofences, incidents, involvement, quality, reconciliation, routes, simplification, speed, ticks, weather
from fleetlake.operators.messages import (
    decode_common,
    delivery_lateness_by_topic as _lateness,
    payload_schema_drift as _drift,
    topic_offset_gaps as _gaps,
)
from fleetlake.session import use_utc
from fleetlake.sources.lake import BACKLOG_TABLE, read_feeds, read_table
from fleetlake.streaming.landing import decode_feed


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_feeds(spark, data_dir)


# --- speeds ------------------------------------------------------------------------------

def avg_speed_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean GPS speed per vehicle type."""
    return speed.avg_speed_by_vehicle_type(_feed(spark, data_dir, "gps_data"))


def avg_speed_by_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, mean and top speed per make and model."""
    return speed.avg_speed_by_make_model(_feed(spark, data_dir, "vehicle_data"))


def vehicle_gps_speed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle against GPS speed per vehicle type."""
    return speed.vehicle_gps_speed_gap(_feed(spark, data_dir, "vehicle_data"),
                                       _feed(spark, data_dir, "gps_data"))


def speed_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean vehicle speed per weather condition of the same tick."""
    return speed.speed_by_weather_condition(_feed(spark, data_dir, "vehicle_data"),
                                            _feed(spark, data_dir, "weather_data"))


def top_speed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices with the highest top speed."""
    return speed.top_speed_devices(_feed(spark, data_dir, "vehicle_data"), 10)


def speed_rank_within_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest GPS readings per vehicle type, up to rank 3."""
    return speed.speed_rank_within_type(_feed(spark, data_dir, "gps_data"), 3)


def approx_speed_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate GPS speed percentiles per vehicle type."""
    return speed.approx_speed_quantiles_by_type(_feed(spark, data_dir, "gps_data"))


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: readings, speeds and first/last time."""
    return speed.device_daily_summary(_feed(spark, data_dir, "vehicle_data"))


# --- incidents ---------------------------------------------------------------------------

def active_incidents_in_area(spark: SparkSession, data_dir: str,
                             fragment: str = incidents.DEFAULT_FRAGMENT) -> DataFrame:
    """Active reports whose location text contains the fragment."""
    return incidents.active_incidents_in_area(_feed(spark, data_dir, "emergency_data"), fragment)


def active_incidents_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active reports within 5 km of the default centre."""
    return incidents.active_incidents_within_radius(_feed(spark, data_dir, "emergency_data"))


def incident_counts_by_type_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and incidents per type and status."""
    return incidents.incident_counts_by_type_status(_feed(spark, data_dir, "emergency_data"))


def incident_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per 0.01-degree cell and type."""
    return incidents.incident_grid_counts(_feed(spark, data_dir, "emergency_data"))


def incident_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from first Active to first Resolved report per incident."""
    return incidents.incident_resolution_times(_feed(spark, data_dir, "emergency_data"))


def incident_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every incident."""
    return incidents.incident_latest_status(_feed(spark, data_dir, "emergency_data"))


def incident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means hotspots of active incident positions."""
    return incidents.incident_hotspot_clusters(_feed(spark, data_dir, "emergency_data"))


# --- weather and traffic -----------------------------------------------------------------

def weather_traffic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and traffic rows at the same event time."""
    return weather.weather_traffic_join(_feed(spark, data_dir, "weather_data"),
                                        _feed(spark, data_dir, "traffic_data"))


def traffic_count_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-traffic pairs per weather condition."""
    return weather.traffic_count_by_weather(_feed(spark, data_dir, "weather_data"),
                                            _feed(spark, data_dir, "traffic_data"))


def weather_traffic_join_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and traffic rows of the same device and time."""
    return weather.weather_traffic_join_by_device(_feed(spark, data_dir, "weather_data"),
                                                  _feed(spark, data_dir, "traffic_data"))


def traffic_count_by_weather_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-device weather-traffic pairs per weather condition."""
    return weather.traffic_count_by_weather_by_device(_feed(spark, data_dir, "weather_data"),
                                                      _feed(spark, data_dir, "traffic_data"))


def weather_in_high_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings per condition within the busiest tenth of hours."""
    return weather.weather_in_high_traffic_hours(_feed(spark, data_dir, "traffic_data"),
                                                 _feed(spark, data_dir, "weather_data"))


def hourly_weather_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather per 0.1-degree cell."""
    return weather.hourly_weather_by_area(_feed(spark, data_dir, "weather_data"))


def aqi_exceedance_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and hours above AQI 100 per day and 0.1-degree cell."""
    return weather.aqi_exceedance_by_area(_feed(spark, data_dir, "weather_data"))


def weather_condition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per day and condition with subtotals."""
    return weather.weather_condition_rollup(_feed(spark, data_dir, "weather_data"))


def weather_asof_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle reading with the latest weather reading of the last ten minutes."""
    return weather.weather_asof_vehicle(_feed(spark, data_dir, "vehicle_data"),
                                        _feed(spark, data_dir, "weather_data"))


# --- devices and ticks -------------------------------------------------------------------

def camera_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle speeds at each camera's sightings: pairs, mean and top speed."""
    return cameras.camera_speed_profile(_feed(spark, data_dir, "traffic_data"),
                                        _feed(spark, data_dir, "vehicle_data"))


def incident_nearest_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident report the nearest camera sighting within 500 m and 5 minutes, to find footage."""
    return cameras.incident_nearest_camera(_feed(spark, data_dir, "emergency_data"),
                                           _feed(spark, data_dir, "traffic_data"))


def camera_sighting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings, devices and first/last time per camera."""
    traffic = _feed(spark, data_dir, "traffic_data")
    return traffic.groupBy("cameraId").agg(
        F.count(F.lit(1)).alias("sightings"), F.countDistinct("deviceId").alias("devices"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def approx_top_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cameras with at least 1% of sightings."""
    return cameras.heavy_hitter_cameras(_feed(spark, data_dir, "traffic_data"), 0.01)


def device_last_known_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest vehicle reading of every device."""
    return devices.device_last_known_position(_feed(spark, data_dir, "vehicle_data"))


def device_track_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance travelled per device."""
    return devices.device_track_distance(_feed(spark, data_dir, "vehicle_data"))


def heading_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step length and bearing of every positioned vehicle reading."""
    return devices.heading_from_positions(_feed(spark, data_dir, "vehicle_data"))


def device_dwell_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops of at least 10 minutes where each reading stays within 100 m of the last."""
    return devices.device_dwell_stops(_feed(spark, data_dir, "vehicle_data"))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving sessions split by 30-minute gaps."""
    return devices.device_sessions(_feed(spark, data_dir, "vehicle_data"))


def active_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and readings per day across all feeds."""
    return devices.active_devices_per_day(_feeds(spark, data_dir))


def approx_distinct_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicle devices per day."""
    return devices.approx_distinct_devices_per_day(_feed(spark, data_dir, "vehicle_data"))


def devices_missing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle devices absent from one of the other feeds."""
    return devices.devices_missing_feed(_feeds(spark, data_dir))


def tick_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per tick across the five feeds."""
    return ticks.tick_reassembly(_feeds(spark, data_dir))


def partial_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks missing from some feeds."""
    return ticks.partial_ticks(_feeds(spark, data_dir))


def feeds_long_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five feeds stacked by column name, tagged with the feed."""
    from fleetlake.operators.long_form import long_union
    return long_union(_feeds(spark, data_dir))


# --- quality and the backlog -------------------------------------------------------------

def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, repeat, null and range figures per feed table."""
    return quality.feed_quality_report(_feeds(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset continuity per topic partition."""
    return _gaps(_feed(spark, data_dir, BACKLOG_TABLE))


def delivery_lateness_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker time minus event time per topic."""
    return _lateness(_feed(spark, data_dir, BACKLOG_TABLE))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown and missing payload fields per topic."""
    return _drift(_feed(spark, data_dir, BACKLOG_TABLE))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded with its topic's schema: id, deviceId, timestamp."""
    return decode_common(_feed(spark, data_dir, BACKLOG_TABLE))


# --- further fleet reports ---------------------------------------------------------------

def feed_freshness_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per device and feed and how far it trails the fleet."""
    return devices.feed_freshness_by_device(_feeds(spark, data_dir))


def incident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident reports per weather condition of the same tick, per 1,000 readings."""
    return weather.incident_rate_by_weather(_feed(spark, data_dir, "weather_data"),
                                            _feed(spark, data_dir, "emergency_data"))


# --- traffic control and transport planning ----------------------------------------------

def speed_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle readings faster than the posted limit of their road cell."""
    return speed.speed_limit_violations(_feed(spark, data_dir, "vehicle_data"), _feed(spark, data_dir, "speed_limits"))


def incident_resolution_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many incidents of each type were resolved, and how fast."""
    return incidents.incident_resolution_by_type(_feed(spark, data_dir, "emergency_data"))


def shared_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jumps per device id that no single vehicle could have driven."""
    return devices.shared_device_ids(_feed(spark, data_dir, "vehicle_data"))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips driven between 0.1-degree cells, with their mean duration."""
    return devices.origin_destination_matrix(_feed(spark, data_dir, "vehicle_data"))


# Zones to report visits to when none are given, as (latitude, longitude) corners.
DEFAULT_FENCES = {
    "south": [(32.6, -117.3), (32.6, -116.9), (33.2, -116.9), (33.2, -117.1), (32.8, -117.1), (32.8, -117.3)],
    "inland": [(33.0, -117.8), (33.0, -116.9), (33.9, -117.3)],
}


def geofence_visits(spark: SparkSession, data_dir: str, fences: dict[str, geofences.Corners] = DEFAULT_FENCES) -> DataFrame:
    """Every vehicle's visits to given zones, with entry and exit time."""
    return geofences.geofence_visits(_feed(spark, data_dir, "vehicle_data"), geofences.fence_table(spark, fences))


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trips that share at least half of the cells they pass."""
    return routes.similar_routes(_feed(spark, data_dir, "vehicle_data"))


def braking_before_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident reports whose vehicle braked hard and stopped just before."""
    return involvement.braking_before_incidents(_feed(spark, data_dir, "vehicle_data"), _feed(spark, data_dir, "emergency_data"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that a feed's topic and landed table don't hold equally often."""
    landed, messages = _feeds(spark, data_dir), _feed(spark, data_dir, BACKLOG_TABLE)
    return reconciliation.feed_differences({feed: decode_feed(messages, feed) for feed in landed}, landed)


def simplified_tracks(spark: SparkSession, data_dir: str, tolerance: float = 0.0005) -> DataFrame:
    """Vehicle tracks with few points, none of those dropped more than ``tolerance`` degrees off the line."""
    return simplification.simplified_tracks(_feed(spark, data_dir, "vehicle_data"), tolerance)
