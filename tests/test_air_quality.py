"""Air-quality exceedance on small hand-built readings."""

from datetime import date, datetime

from fleetlake.operators.weather import aqi_exceedance_by_area

# Made up for the test: (timestamp, location, AQI). NaN sorts above every number in
# Spark, so it must never count as unhealthy nor become the day's highest value.
READINGS = [
    (datetime(2024, 3, 1, 8, 5), "[33.01,-117.02]", 150.0),
    (datetime(2024, 3, 1, 8, 40), "[33.02,-117.03]", 101.0),
    (datetime(2024, 3, 1, 9, 10), "[33.03,-117.04]", 100.0),   # at the threshold: not above
    (datetime(2024, 3, 1, 10, 0), "[33.04,-117.05]", float("nan")),
    (datetime(2024, 3, 1, 11, 0), "[33.05,-117.06]", None),
    (datetime(2024, 3, 1, 12, 0), "[34.5,-117.06]", 300.0),    # another cell
    (datetime(2024, 3, 2, 0, 30), "[33.01,-117.02]", 20.0),    # next day
    (datetime(2024, 3, 1, 13, 0), "not a position", 400.0),    # no position: left out
    (None, "[33.01,-117.02]", 400.0),                          # no time: left out
]


def test_aqi_exceedance_counts_hours_and_ignores_nan(spark):
    df = spark.createDataFrame(READINGS, "timestamp timestamp, location string, AQI double").repartition(3)
    got = {(r.day, r.cell_lat, r.cell_lon): (r.readings, r.unhealthy_readings, r.unhealthy_hours, r.max_aqi)
           for r in aqi_exceedance_by_area(df).collect()}
    assert got == {
        (date(2024, 3, 1), 330, -1171): (5, 2, 1, 150.0),
        (date(2024, 3, 1), 345, -1171): (1, 1, 1, 300.0),
        (date(2024, 3, 2), 330, -1171): (1, 0, 0, 20.0),
    }
