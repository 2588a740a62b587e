"""Test the streaming jobs with edge-case rows arriving out of order across micro-batches, including crash recovery."""

from __future__ import annotations

import random
import shutil
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_reference_sql
from tests.made_up import raw_schema, make_trip, write_parquet_file
from tests.storage import list_data_files, get_pushed_filters
from tripmart.cli import main
from tripmart.models.inputs import ParquetDelivery, main_table
from tripmart.plans.publishing import read_conformed
from tripmart.services import SERVICES, YELLOW
from tripmart.sources.monthly import MonthlyStore, with_file_month
from tripmart.streaming import monitors, trips
from tripmart.streaming.feeds import read_record_stream, read_file_path_stream


@pytest.fixture
def odd(spark, deliveries):
    return ParquetDelivery(spark, deliveries["odd"])


@pytest.fixture
def feed_in_pieces(spark, odd, lake, tmp_path):
    """Provide a function that runs a job on half the records, deletes its checkpoint commit and restarts with the rest.

    By default, the second half stores pickup times as strings.
    """

    def run_with_restart(start_query, change_schema=True):
        for batch_id in (0, 1):
            for service in SERVICES:
                records = pq.read_table(odd.path(main_table(service)))
                shuffled_indices = random.Random(3).sample(
                    range(len(records)), len(records)
                )
                schema = raw_schema(
                    service,
                    **(
                        {service.pickup: pa.string()}
                        if change_schema and batch_id
                        else {}
                    ),
                )
                rows = (
                    records.take(shuffled_indices[batch_id::2]).cast(schema).to_pylist()
                )
                write_parquet_file(
                    tmp_path / service.slug / f"{batch_id}.parquet", schema, rows
                )
            for commit in Path(lake.root).rglob("commits/*"):
                commit.unlink()
            query = start_query(
                read_file_path_stream(
                    spark,
                    {service: str(tmp_path / service.slug) for service in SERVICES},
                )
            )
            query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [0, 1]

    return run_with_restart


def test_conforming_appends_each_row_exactly_once(
    spark, feed_in_pieces, odd, lake, tmp_path
):
    store = lake.conformed(YELLOW)

    def start_query(paths_df):
        stream_df = read_record_stream(spark, YELLOW, str(tmp_path / YELLOW.slug))
        return trips.start_conforming(
            stream_df, YELLOW, store.path, f"{lake.root}/progress"
        )

    feed_in_pieces(start_query, change_schema=False)
    assert_same_rows(
        read_conformed(store, YELLOW),
        run_reference_sql("conform_yellow_trips", odd.folder),
    )


def test_streaming_and_batch_jobs_cannot_share_output_directory(spark, odd, lake):
    def stream_into(store):
        stream_df = read_record_stream(spark, YELLOW, odd.path("yellow_trips"))
        trips.start_conforming(
            stream_df, YELLOW, store.path, f"{store.path}-progress"
        ).awaitTermination()

    stream_store, batch_store = (
        MonthlyStore(spark, f"{lake.root}/{name}") for name in ("streamed", "batched")
    )
    stream_into(stream_store)
    batch_store.write(odd.conformed("yellow_trips"))
    with pytest.raises(FileExistsError, match="belongs to a stream"):
        stream_store.write(odd.conformed("yellow_trips"))
    with pytest.raises(FileExistsError, match="months from batch jobs"):
        stream_into(batch_store)


def test_deduplication_emits_one_source_record_per_trip(feed_in_pieces, odd, lake):
    feed_in_pieces(lambda paths_df: trips.start_deduplication(paths_df, lake.warehouse))
    deduplicated = trips.distinct_trips(lake.warehouse).toArrow()
    key_columns = ["service_type", "id", "vendorid", "pickup_datetime"]
    assert_same_rows(
        deduplicated.select(key_columns),
        run_reference_sql("staged_trips", odd.folder).select(key_columns),
    )

    output_records = deduplicated.drop_columns("id")
    source_records = run_reference_sql("regular_records", odd.folder).select(
        output_records.column_names
    )
    assert set(map(repr, output_records.to_pylist())) <= set(
        map(repr, source_records.to_pylist())
    )


def test_final_monthly_revenue_matches_batch_table(feed_in_pieces, odd, lake):
    feed_in_pieces(
        lambda paths_df: trips.start_monthly_revenue(
            paths_df, odd.dimension(), lake.warehouse
        )
    )
    assert_same_rows(
        lake.warehouse.read(trips.LIVE_MONTHLY),
        run_reference_sql("fact_trips_monthly", odd.folder),
    )


def test_higher_priority_late_duplicate_can_remove_monthly_total(
    spark, odd, lake, tmp_path
):
    def ingest_and_get_trip_counts(filename, record):
        write_parquet_file(tmp_path / "inbox" / filename, raw_schema(YELLOW), [record])
        paths_df = read_file_path_stream(spark, {YELLOW: str(tmp_path / "inbox")})
        trips.start_monthly_revenue(
            paths_df, odd.dimension(), lake.warehouse
        ).awaitTermination()
        return [
            row.total_monthly_trips
            for row in lake.warehouse.table(trips.LIVE_MONTHLY).collect()
        ]

    assert ingest_and_get_trip_counts(
        "sound.parquet", make_trip(YELLOW, "2020-02-10 08:00", 600)
    ) == [1]
    assert (
        ingest_and_get_trip_counts(
            "earlier.parquet", make_trip(YELLOW, "2020-02-10 08:00", 0)
        )
        == []
    )


def test_handles_mixed_schemas_within_and_across_batches(spark, odd, lake, tmp_path):
    for tables in (
        ["green_trips"],
        ["yellow_trips", "yellow_trips_text"],
        ["green_trips_retyped"],
    ):
        for table in tables:
            shutil.copy(odd.path(table), tmp_path / f"{table} [copy].parquet")
        paths_df = read_file_path_stream(
            spark, {service: f"{tmp_path}/{service.slug}_*" for service in SERVICES}
        )
        trips.start_monthly_revenue(
            paths_df, odd.dimension(), lake.warehouse
        ).awaitTermination()
    assert_same_rows(
        lake.warehouse.read(trips.LIVE_MONTHLY),
        run_reference_sql("stream_mixed_layouts", odd.folder),
    )


@pytest.fixture
def take(spark, odd, lake, tmp_path):
    """Provide a function that runs both stateful trip jobs on a batch of yellow trips with the given pickup times."""

    def process_batch(batch_id, pickup_times):
        path = write_parquet_file(
            tmp_path / f"{batch_id}.parquet",
            raw_schema(YELLOW),
            [make_trip(YELLOW, time) for time in pickup_times],
        )
        raw_by_service = {YELLOW: with_file_month(spark.read.parquet(path))}
        trips.update_monthly_revenue(
            lake.warehouse, odd.dimension(), raw_by_service, batch_id
        )
        trips.append_new_trips(lake.warehouse, raw_by_service, batch_id)

    return process_batch


def test_late_record_reprocesses_only_its_pickup_day(lake, take):
    take(0, [f"2020-02-{day:02} 08:00" for day in range(1, 30)])
    with (
        mock.patch.object(
            trips, "facts_of_records", wraps=trips.facts_of_records
        ) as facts_spy,
        mock.patch.object(
            trips, "without_key_in", wraps=trips.without_key_in
        ) as anti_join_spy,
    ):
        take(1, ["2020-02-10 09:00"])
    (staged_df,), existing_df = (
        facts_spy.call_args.args[0],
        anti_join_spy.call_args.args[1],
    )
    assert (staged_df.count(), existing_df.count()) == (2, 1)
    assert all(
        "EqualTo(pickup_day,20200210)" in get_pushed_filters(df)
        for df in (staged_df, existing_df)
    )
    assert lake.warehouse.read(trips.LIVE_MONTHLY).first().total_monthly_trips == 30


def test_replaying_last_batch_after_compaction_is_idempotent(lake, take):
    for batch_id in range(3):
        take(batch_id, ["2020-02-10 08:00", f"2020-02-2{batch_id} 08:00"])
    assert main(["--database", lake.database, "compact-streams", lake.root]) == 0
    take(2, ["2020-02-10 08:00", "2020-02-22 08:00"])

    warehouse = lake.warehouse
    assert trips.distinct_trips(warehouse).count() == 4
    assert warehouse.read(trips.LIVE_MONTHLY).first().total_monthly_trips == 4
    for table in (trips.DISTINCT_TRIPS, trips.CANDIDATES):
        assert {
            path.parent.name for path in list_data_files(warehouse.location(table))
        } == {"batch=1", "batch=2"}


def test_late_rows_are_counted_in_their_event_time_windows(feed_in_pieces, odd, lake):
    feed_in_pieces(
        lambda paths_df: monitors.start_borough_demand(
            paths_df, odd.dimension(), lake.warehouse
        )
    )
    assert_same_rows(
        monitors.borough_demand(lake.warehouse),
        run_reference_sql("stream_borough_demand", odd.folder),
    )


def test_late_rows_extend_and_merge_busy_periods(feed_in_pieces, odd, lake):
    feed_in_pieces(
        lambda paths_df: monitors.start_pickup_slots(
            paths_df.filter("service_type = 'Yellow'"), lake.warehouse
        )
    )
    assert_same_rows(
        monitors.get_busy_periods(lake.warehouse),
        run_reference_sql("stream_busy_periods", odd.folder),
    )


def test_quality_counters_count_each_row_exactly_once(feed_in_pieces, odd, lake):
    feed_in_pieces(
        lambda paths_df: monitors.start_quality_counters(
            paths_df, odd.dimension(), lake.warehouse
        )
    )
    assert_same_rows(
        lake.warehouse.read(monitors.QUALITY_COUNTERS),
        run_reference_sql("stream_quality_counters", odd.folder),
    )


def test_month_is_parsed_from_filename_when_file_date_is_missing(spark, lake, tmp_path):
    store = lake.conformed(YELLOW)
    input_dir = tmp_path / "inbox"

    def ingest_file(filename):
        write_parquet_file(
            input_dir / filename,
            raw_schema(YELLOW, file_date=None),
            [make_trip(YELLOW, "2020-03-31 23:00")],
        )
        stream_df = read_record_stream(spark, YELLOW, str(input_dir))
        trips.start_conforming(
            stream_df, YELLOW, store.path, f"{lake.root}/progress"
        ).awaitTermination()

    ingest_file("yellow_tripdata_2020-04.parquet")
    with pytest.raises(
        StreamingQueryException, match="No file month for undated.parquet"
    ):
        ingest_file("undated.parquet")
    assert [
        (row.year, row.month) for row in read_conformed(store, YELLOW).collect()
    ] == [(2020, 4)]


def test_stream_resumes_with_new_schema_but_rejects_new_checkpoint(
    spark, lake, tmp_path
):
    store = lake.conformed(YELLOW)
    input_dir = tmp_path / "inbox"
    command = [
        "stream-conform",
        "yellow",
        str(input_dir),
        store.path,
        str(tmp_path / "progress"),
    ]
    write_parquet_file(
        input_dir / "yellow_tripdata_2020-03.parquet",
        raw_schema(YELLOW),
        [make_trip(YELLOW, "2020-03-10")],
    )
    main(command)

    new_schema = raw_schema(YELLOW, file_date=None, vendorid=pa.string())
    april_path = write_parquet_file(
        input_dir / "yellow_tripdata_2020-04.parquet",
        new_schema,
        [make_trip(YELLOW, None, vendorid="2.0")],
    )
    with pytest.raises(StreamingQueryException):
        main(command)
    main([*command, "--layout-of", april_path])
    assert sorted(
        (row.month, row.vendorid) for row in read_conformed(store, YELLOW).collect()
    ) == [(3, 1), (4, 2)]

    with pytest.raises(FileExistsError, match="another checkpoint"):
        main([*command[:-1], str(tmp_path / "fresh")])
