"""Streaming jobs: results equal the batch definitions, and a stop and restart neither loses nor repeats rows."""

import datetime as dt
import os

import pytest

from zipscope.operators import complaints, noise
from zipscope.sources.schemas import schema_of
from zipscope.streaming import complaints as streams

T0 = dt.datetime(2019, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def request(key, created_h, received_h, zip_code, ctype, status="Open"):
    # Made-up service requests for the test.
    created = None if created_h is None else T0 + dt.timedelta(hours=created_h)
    return (key, created, None, "NYPD", ctype, "d", zip_code, "1 Main St", "B", 40.7, -74.0, status, None,
            T0 + dt.timedelta(hours=received_h))


ARRIVALS = [
    [request(1, 0, 0, "10001", "Noise"), request(2, 1, 1, "10001", "Noise - Vehicle"),
     request(3, 2, 2, " 10002 ", "Street Condition"), request(3, 2, 2, " 10002 ", "Street Condition")],
    [request(1, 0, 5, "10003", "Noise", "Closed"), request(4, 100, 6, "10001-1234", "Noise"),
     request(5, None, 6, "10001", "Noise"), request(6, 3, 6, "N/A", "Noise")],
    # Arrives after a request created 100 hours in: more than three days behind, dropped.
    [request(7, 20, 7, "10001", "Noise"), request(8, 90, 7, "10002", "Noise - Park"),
     request(2, 1, 8, "10002", "Street Condition", "Closed")],
    [request(9, 99, 9, "10001", "Noise - Residential"), request(1, 0, 10, "10009", "Noise")],
]


def stage(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = f"{folder}/batch-{i}"
        spark.createDataFrame(rows, schema_of("complaints")).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        target = f"{folder}/arrival-{i:03d}.parquet"
        os.rename(f"{path}/{part}", target)
        os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))


def sorted_rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def arrival_dirs(spark, scratch):
    first, second = f"{scratch}/source", f"{scratch}/later"
    stage(spark, first, ARRIVALS[:2])
    stage(spark, second, ARRIVALS[2:])
    return scratch, first, second


def add_later_files(first, second):
    for i, name in enumerate(sorted(f for f in os.listdir(second) if f.endswith(".parquet"))):
        target = f"{first}/arrival-late-{i:03d}.parquet"
        os.rename(f"{second}/{name}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def whole(spark, first):
    return spark.read.schema(schema_of("complaints")).parquet(first)


def test_latest_state_stream_restarts_without_loss(spark, arrival_dirs):
    scratch, first, second = arrival_dirs
    target, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    streams.start_latest_state(spark, streams.arrivals(spark, first), target, ckpt).awaitTermination()
    add_later_files(first, second)
    streams.start_latest_state(spark, streams.arrivals(spark, first), target, ckpt).awaitTermination()
    got = streams.current_state(spark, target)
    want = complaints.latest_state(whole(spark, first)).select(*complaints.COMPLAINT_COLUMNS)
    assert sorted_rows(got, "unique_key", "status", "incident_zip") == sorted_rows(want, "unique_key", "status", "incident_zip")


def test_scores_stream_moves_requests_and_restarts(spark, arrival_dirs):
    scratch, first, second = arrival_dirs
    counts, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    streams.start_complaint_scores(spark, streams.arrivals(spark, first, files_per_batch=1), counts, ckpt).awaitTermination()
    add_later_files(first, second)
    streams.start_complaint_scores(spark, streams.arrivals(spark, first, files_per_batch=1), counts, ckpt).awaitTermination()
    got = streams.current_scores(spark, counts)
    want = complaints.complaint_scores(complaints.complaint_type_counts(complaints.latest_state(whole(spark, first))))
    cols = ("zip_code", "noise_count", "street_condition_count")
    assert sorted_rows(got, *cols) == sorted_rows(want, *cols)
    assert ("10009", 1, None) in sorted_rows(got, *cols)


def test_scores_stream_calls_no_python_per_request(spark, arrival_dirs, capsys):
    scratch, first, _ = arrival_dirs
    query = streams.start_complaint_scores(spark, streams.arrivals(spark, first), f"{scratch}/counts", f"{scratch}/ckpt")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Pandas" not in plan


def test_scores_stream_repeats_a_batch_without_counting_twice(spark, arrival_dirs):
    scratch, first, second = arrival_dirs
    add_later_files(first, second)
    counts, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    start = lambda: streams.start_complaint_scores(spark, streams.arrivals(spark, first, files_per_batch=1), counts, ckpt).awaitTermination()
    start()
    before = sorted_rows(streams.current_scores(spark, counts), "zip_code", "noise_count", "street_condition_count")
    # As if the query had died after the last batch was written and before it was noted as done.
    for name in ("3", ".3.crc"):
        os.rename(f"{ckpt}/commits/{name}", f"{scratch}/dropped-commit{name}")
    start()
    assert os.path.exists(f"{ckpt}/commits/3")
    assert sorted_rows(streams.current_scores(spark, counts), "zip_code", "noise_count", "street_condition_count") == before


def test_daily_noise_stream_drops_late_rows_and_restarts(spark, arrival_dirs):
    scratch, first, second = arrival_dirs
    out, ckpt = f"{scratch}/noise", f"{scratch}/ckpt"
    streams.start_daily_noise_counts(spark, streams.arrivals(spark, first), out, ckpt).awaitTermination()
    add_later_files(first, second)
    streams.start_daily_noise_counts(spark, streams.arrivals(spark, first), out, ckpt).awaitTermination()
    got = sorted_rows(streams.current_daily_noise_counts(spark, out), "zip_code", "day", "noise_requests")
    want = sorted_rows(noise.daily_noise_counts(whole(spark, first)), "zip_code", "day", "noise_requests")
    assert got == want
    assert ("10001", dt.date(2019, 3, 2), 1) not in got  # request 7 arrived late
    assert ("10001", dt.date(2019, 3, 1), 2) in got


def test_replayed_batch_rewrites_the_same_version(spark, arrival_dirs):
    scratch, first, _ = arrival_dirs
    target, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    streams.start_latest_state(spark, streams.arrivals(spark, first), target, ckpt).awaitTermination()
    before = sorted_rows(streams.current_state(spark, target), "unique_key", "status")
    # Forget the last commit, as if the query died after writing its output.
    commits = sorted(os.listdir(f"{ckpt}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    last = [c for c in commits if c.isdigit()][-1]
    os.rename(f"{ckpt}/commits/{last}", f"{scratch}/dropped-commit-{last}")
    if os.path.exists(f"{ckpt}/commits/.{last}.crc"):
        os.rename(f"{ckpt}/commits/.{last}.crc", f"{scratch}/dropped-commit-{last}.crc")
    streams.start_latest_state(spark, streams.arrivals(spark, first), target, ckpt).awaitTermination()
    assert sorted_rows(streams.current_state(spark, target), "unique_key", "status") == before


def test_noise_counts_before_any_day_has_closed(spark, scratch):
    stage(spark, f"{scratch}/source", ARRIVALS[:1])
    streams.start_daily_noise_counts(spark, streams.arrivals(spark, f"{scratch}/source"), f"{scratch}/noise", f"{scratch}/ckpt").awaitTermination()
    assert sorted_rows(streams.current_daily_noise_counts(spark, f"{scratch}/noise"), "zip_code", "noise_requests") == [("10001", 2)]
