"""Journeys of made-up plates, worked out by hand."""

import datetime

import pytest

from freqmoments.plans import journeys

MIDNIGHT = datetime.datetime(2026, 3, 29)


@pytest.fixture()
def folder(spark, tmp_path):
    """Two cameras in the north, one 100 km to the south, and reads given by plate, camera and minute."""

    def write(reads):
        cameras = [(1, "north", 50.0, 8.0), (2, "north", 50.01, 8.0), (3, "south", 49.1, 8.0)]
        spark.createDataFrame(cameras, "camera_id long, zone string, lat double, lon double").write.parquet(f"{tmp_path}/cameras.parquet")
        rows = [(i, camera, plate, MIDNIGHT + datetime.timedelta(minutes=at)) for i, (plate, camera, at) in enumerate(reads)]
        rows += rows[:2]
        schema = "read_id long, camera_id long, plate string, read_at timestamp_ntz"
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/camera_reads.parquet")
        return str(tmp_path)

    return write


def test_zone_trips(spark, folder):
    reads = [("a", 1, -20), ("a", 2, 10), ("a", 3, 40), ("a", 3, 71), ("a", 1, 200), ("a", 3, 210)]
    reads += [("b", 1, 0), ("b", 3, 20.5), ("b", 9, 21), ("c", 1, 0), ("", 1, 0), ("", 1, 1), ("NOPLATE", 1, 0), ("NOPLATE", 1, 1), (None, 1, 0), (None, 1, 1)]
    reads += [("d", 2, 100), ("d", 2, 100)]
    found = sorted(map(tuple, journeys.zone_trips(spark, folder(reads)).collect()))
    assert found == [("north", "north", 1, 1, 0.0), ("north", "south", 3, 2, pytest.approx((60 + 10 + 20.5) / 3))]


def test_impossible_moves(spark, folder):
    reads = [("a", 1, 0), ("a", 3, 29), ("a", 3, 29), ("a", 1, 200), ("a", 2, 200), ("b", 1, 0), ("b", 3, 31), ("", 3, 119), ("", 1, 121), (None, 1, 0), (None, 3, 0)]
    found = sorted(map(tuple, journeys.impossible_moves(spark, folder(reads)).collect()))
    assert found == [("", 1, 1, MIDNIGHT + datetime.timedelta(minutes=121)), ("a", 4, 2, MIDNIGHT + datetime.timedelta(minutes=29))]
