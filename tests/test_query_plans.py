"""Test the physical plan properties that keep queries efficient on very large tables."""

import re

import pytest

from kerbstone.plans.lake.silver import get_first_deliveries, build_silver_tables
from kerbstone.plans.racing.laps import build_laps
from kerbstone.queries import QUERIES
from kerbstone.session import checkpoint
from kerbstone.settings import ConsumerSettings
from kerbstone.sources.tables import read_table
from kerbstone.streaming.consumer import TopicStream
from tests.builders import message, collect_rows
from tests.scans import get_final_plan

PAYLOAD_FIELDS_READ = {
    "session_car_specs": {"CarModel"},
    "braking_zones": {"Brake", "SpeedKmh"},
    "lap_fuel_use": {"Fuel", "CompletedLaps"},
    "damage_incidents": {"CarDamage", "CompletedLaps", "NormalizedCarPosition"},
    "active_car_positions": {"ActiveCars", "CarCoordinates", "CarID", "PlayerCarID"},
    "daily_usage_rollup": {"CarModel", "Track"},
    "anchored_buckets": set(),
    "telemetry_without_login": set(),
}


def extract_payload_fields(plan):
    return set(
        re.findall(r"[<,]([A-Z]\w*):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )


@pytest.mark.parametrize("name", PAYLOAD_FIELDS_READ)
def test_queries_prune_unused_payload_fields(spark, sample_dir, name):
    plan = get_final_plan(QUERIES[name](spark, sample_dir))
    assert extract_payload_fields(plan) == PAYLOAD_FIELDS_READ[name]
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_laps_read_only_fields_required_by_selected_columns(spark, sample_dir):
    lap_times_df = build_laps(read_table(spark, sample_dir, "telemetry_events")).select(
        "lap_ms"
    )
    assert extract_payload_fields(get_final_plan(lap_times_df)) == {
        "CompletedLaps",
        "ILastTime",
        "IsValidLap",
    }


def test_deduplication_reads_one_field_per_payload(spark, sample_dir):
    first_deliveries_df = get_first_deliveries(
        read_table(spark, sample_dir, "telemetry_events")
    )
    assert extract_payload_fields(get_final_plan(first_deliveries_df)) == {
        "PacketID",
        "NumberOfSessions",
    }


def test_silver_payloads_use_one_shuffle_and_no_broadcast(spark, sample_dir):
    events_df = read_table(spark, sample_dir, "telemetry_events")
    first_deliveries_df = checkpoint(get_first_deliveries(events_df))
    physics_df = build_silver_tables(events_df, first_deliveries_df)["physics"]
    assert get_final_plan(physics_df).count("Exchange") == 1
    expected_df = first_deliveries_df.where("payload_kind = 'physics'")
    assert collect_rows(physics_df, *first_deliveries_df.columns) == collect_rows(
        expected_df
    )


@pytest.mark.parametrize("name", ["track_speed_profile", "tyre_operating_ranges"])
def test_reused_samples_are_scanned_once(spark, sample_dir, tiny_slices, name):
    assert get_final_plan(QUERIES[name](spark, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["state_labels", "wheel_readings", "physics_page_decode"]
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, name):
    assert "Exchange" not in get_final_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["schema_drift_report", "identity_changes"])
def test_json_documents_are_parsed_once(spark, sample_dir, name):
    assert get_final_plan(QUERIES[name](spark, sample_dir)).count("from_json") == 1


def test_micro_batches_use_aqe_to_split_skewed_keys(spark, data, target):
    aqe_used_per_batch = []

    class PlanProbeStream(TopicStream):
        name = "probe"

        def write(self, batch, batch_id):
            aqe_used_per_batch.append(
                "AQEShuffleRead" in get_final_plan(batch.hint("rebalance", "topic"))
            )

    data.add("topic_messages", [message(1, None)])
    PlanProbeStream(
        spark, ConsumerSettings(data.table("topic_messages"), target)
    ).drain()
    assert aqe_used_per_batch == [True]
