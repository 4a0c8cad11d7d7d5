"""Reshape telemetry payloads: map codes to labels and explode arrays by wheel and by car."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, posexplode, sqrt

from kerbstone.functions.readings import posexplode_names, finite_or_null, code_to_label
from kerbstone.model import labels
from kerbstone.plans.racing.car_state import get_wheel_value
from kerbstone.sources.tables import read_table

AXES = ("x", "y", "z")

LABELLED_FIELDS = {
    "status": ("Status", labels.STATUS),
    "session_type": ("Session", labels.SESSION_TYPE),
    "flag": ("Flag", labels.FLAG),
    "penalty": ("Penalty", labels.PENALTY),
    "track_grip": ("TrackGripStatus", labels.TRACK_GRIP),
    "rain": ("RainIntensity", labels.RAIN),
    "rain_in_10_min": ("RainIntensityIn10Min", labels.RAIN),
    "rain_in_30_min": ("RainIntensityIn30Min", labels.RAIN),
}

WHEEL_CHANNELS = {
    "pressure": "WheelPressure",
    "core_temp": "TyreCoreTemp",
    "slip": "WheelSlip",
    "brake_temp": "BrakeTemp",
    "pad_life": "PadLife",
    "disc_life": "DiscLife",
}


def state_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the state codes of graphics events to labels."""
    graphics = read_table(spark, data_dir, "telemetry_events").where(
        "graphics IS NOT NULL"
    )
    return graphics.select(
        "record_id",
        *(
            code_to_label(f"graphics.{field}", label_names).alias(column)
            for column, (field, label_names) in LABELLED_FIELDS.items()
        ),
    )


def wheel_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the per-wheel arrays of physics events into one row per wheel."""
    physics = read_table(spark, data_dir, "telemetry_events").where(
        "physics IS NOT NULL"
    )
    contact_point = get_wheel_value("TyreContactPoint")
    return physics.select("*", posexplode_names(labels.WHEELS, "wheel")).select(
        "record_id",
        "wheel",
        "session_id",
        "event_time",
        *(
            get_wheel_value(channel).alias(column)
            for column, channel in WHEEL_CHANNELS.items()
        ),
        *(
            get(contact_point, i).alias(f"contact_{axis}")
            for i, axis in enumerate(AXES)
        ),
    )


def active_car_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active car's coordinates and distance from the player, per graphics event."""
    graphics = col("graphics")
    active_ids = F.slice(graphics["CarID"], 1, graphics["ActiveCars"])
    player_slot = array_position(active_ids, graphics["PlayerCarID"]).cast("int")
    cars = (
        read_table(spark, data_dir, "telemetry_events")
        .where(graphics["ActiveCars"] > 0)
        .withColumns(
            {"coordinates": graphics["CarCoordinates"], "player_place": player_slot - 1}
        )
        .select("*", posexplode(active_ids).alias("place", "car_id"))
    )
    car_xyz = get("coordinates", "place")
    player_xyz = get("coordinates", "player_place")
    dx, dy, dz = (
        finite_or_null(get(car_xyz, i)) - finite_or_null(get(player_xyz, i))
        for i in range(len(AXES))
    )
    return cars.select(
        "record_id",
        (col("place") + 1).alias("slot"),
        "session_id",
        "car_id",
        *(get(car_xyz, i).alias(axis) for i, axis in enumerate(AXES)),
        col("place").eqNullSafe(col("player_place")).alias("is_player"),
        sqrt(dx * dx + dy * dy + dz * dz).alias("distance_m"),
    )
