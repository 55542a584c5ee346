"""Streaming jobs produce the same results regardless of batching, arrival order, redelivery or restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from jamhouse.sources.warehouse import STAGING
from jamhouse.statements import statement
from jamhouse.streaming import alerts, hourly, ingest, live, pulse
from jamhouse.streaming.feed import MAX_CLOSED_FOLDERS, start_feed_query
from jamhouse.streaming.replay import split_by_arrival, replay
from tests import builders
from tests.support import assert_same_rows, crash_when_publishing, run_sql, values

# Job name -> (job, result reader, last table the job commits).
JOBS = {
    "stream_ingest_readings": (
        ingest.INGEST_JOB,
        ingest.ingest_outcomes,
        "staging/rejets_flux",
    ),
    "stream_hourly_district_traffic": (
        hourly.HOURLY_JOB,
        hourly.district_hours,
        "datamart/trafic_horaire_en_direct",
    ),
    "stream_live_segment_state": (
        live.LIVE_JOB,
        live.segment_states,
        "datamart/etat_des_segments",
    ),
    "stream_jam_alerts": (
        alerts.ALERTS_JOB,
        alerts.jam_alerts,
        "staging/episodes_bouchons",
    ),
    "stream_feed_pulse": (
        pulse.HEARTBEAT_JOB,
        pulse.hourly_arrivals,
        "datamart/pouls_des_capteurs",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_data_crash_and_redelivery(
    awkward, awkward_dir, warehouse, tmp_path, name
):
    job, read_result, last_table = JOBS[name]
    landing_dir = str(tmp_path / "landing")
    warehouse.places.replace(awkward.places)
    early_df, late_df = split_by_arrival(awkward.readings, 2)

    def process_readings(readings_df):
        readings_df.write.mode("append").parquet(landing_dir)
        start_feed_query(warehouse, landing_dir, job).awaitTermination()

    process_readings(late_df)
    with crash_when_publishing(last_table), pytest.raises(StreamingQueryException):
        process_readings(early_df)
    process_readings(awkward.readings)
    assert_same_rows(read_result(warehouse), run_sql(awkward_dir, statement(name)))


def test_late_reading_merges_episodes_across_partition_boundary(spark, warehouse):
    def process_readings(**event_times: str) -> list:
        congested_fields = {"indice_congestion": 3.0, "received_at": "2024-03-07 06:00"}
        readings = [
            {
                "reading_id": ord(label),
                "date_heure": f"2024-03-{time}",
                **congested_fields,
            }
            for label, time in event_times.items()
        ]
        alerts.update_jam_alerts(warehouse, builders.readings(spark, *readings))
        return values(alerts.jam_alerts(warehouse), "debut", "fin", "nb_lectures")

    start = datetime(2024, 3, 6, 23, 40)
    assert process_readings() == []
    assert process_readings(a="06 23:40", b="06 23:50", c="07 00:10") == [
        (start, datetime(2024, 3, 6, 23, 50), 2)
    ]
    assert process_readings(d="07 00:00") == [(start, datetime(2024, 3, 7, 0, 10), 4)]
    assert process_readings(d="07 00:00", e="06 23:45") == [
        (start, datetime(2024, 3, 7, 0, 10), 5)
    ]


def test_journal_compaction_does_not_double_count_readings(spark, warehouse):
    warehouse.places.replace(builders.places(spark, {}))
    readings = [
        {"reading_id": reading_id} for reading_id in range(MAX_CLOSED_FOLDERS + 1)
    ]
    next_partition_reading = {"reading_id": 99, "received_at": "2024-03-08"}
    for reading in [*readings, next_partition_reading, readings[0]]:
        hourly.update_district_hours(warehouse, builders.readings(spark, reading))
    assert values(hourly.district_hours(warehouse), "nb_mesures") == [len(readings) + 1]
    assert (
        len(
            warehouse.table(STAGING, "journal_trafic_horaire_en_direct")
            .version()
            .folders
        )
        == 2
    )


def test_heartbeat_job_deduplicates_redelivered_readings(
    awkward, awkward_dir, warehouse
):
    for _ in range(2):
        replay(warehouse, awkward.readings, pulse.HEARTBEAT_JOB, deliveries=1)
    actual_df = pulse.hourly_arrivals(warehouse)
    assert_same_rows(actual_df, run_sql(awkward_dir, statement("stream_feed_pulse")))
