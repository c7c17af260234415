"""Streaming jobs over a folder of arrival-ordered files that the test writes;
each job is stopped after part of the files and resumed from its checkpoint."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freqmoments.operators import exact, kmv, tidemark, tow
from freqmoments.sources.store import fresh_folder
from freqmoments.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def arrivals(spark, sf0001):
    """Camera reads split into four files by arrival time, written in order."""
    reads = spark.read.parquet(f"{sf0001}/camera_reads.parquet")
    ranked = reads.withColumn("_part", F.ntile(4).over(Window.orderBy("received_at", "read_id")))
    source = fresh_folder(spark, "test_stream_source")
    parts = []
    for i in range(1, 5):
        path = f"{source}/part-{i}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        parts.append(path)
    return reads, source, parts


def run_twice(spark, run, parts, source):
    """Runs a job on the first two files, then resumes it on all four."""
    run_dir = fresh_folder(spark, "test_stream_run")
    cp, out = f"{run_dir}/checkpoint", f"{run_dir}/out"
    first = fresh_folder(spark, "test_stream_first")
    spark.read.parquet(*parts[:2]).coalesce(1).write.parquet(f"{first}/a")
    run(jobs.read_stream(spark, first), cp, out)
    spark.read.parquet(*parts[2:]).coalesce(1).write.parquet(f"{first}/b")
    run(jobs.read_stream(spark, first), cp, out)
    return out


def test_tidemark_stream(spark, arrivals):
    reads, source, parts = arrivals
    out = run_twice(spark, jobs.tidemark_stream, parts, source)
    want = tidemark.tidemark_sketch(reads, "plate").select("trial", "z")
    state = jobs.tidemark_state(spark, out)
    assert rows(state.select("trial", "z")) == rows(want)
    assert {r["f0_estimate"] for r in state.collect()} == {tidemark.tidemark_f0(reads, "plate").first()["f0_estimate"]}


def test_tow_stream(spark, arrivals):
    reads, source, parts = arrivals
    out = run_twice(spark, jobs.tow_stream, parts, source)
    assert rows(jobs.tow_state(spark, out).select("cell", "z")) == rows(tow.tow_sketch(reads, "plate").select("cell", "z"))


def test_count_stream(spark, arrivals):
    reads, source, parts = arrivals
    out = run_twice(spark, jobs.plate_count_stream, parts, source)
    assert rows(jobs.count_moments(spark, out)) == rows(exact.exact_moments(reads, "plate"))
    assert rows(jobs.count_top(spark, out)) == rows(exact.top_keys(reads, "plate", 100, name="plate"))


def test_kmv_stream(spark, arrivals):
    reads, source, parts = arrivals
    out = run_twice(spark, jobs.kmv_stream, parts, source)
    state = jobs.kmv_state(spark, out)
    assert rows(state.select("trial", "h")) == rows(kmv.kmv_sketch(reads, "plate").select("trial", "h"))


def test_daily_stream(spark, arrivals):
    reads, source, parts = arrivals
    out = run_twice(spark, jobs.daily_kmv_stream, parts, source)
    days = reads.withColumn("read_day", F.to_date("read_at"))
    want = kmv.kmv_sketch(days, "plate", 256, 5, 42, by=["read_day"])
    assert rows(jobs.stored_sketches(spark, out, 256, "read_day date")) == rows(want)


def test_hourly_stream(spark, arrivals):
    reads, source, parts = arrivals
    out = run_twice(spark, jobs.hourly_stream, parts, source)
    got = jobs.hourly_with_open_windows(spark, out, reads)
    assert rows(got) == rows(jobs.hourly_batch(reads))


def test_sliding_stream(spark, arrivals):
    reads, source, parts = arrivals
    out = run_twice(spark, jobs.sliding_stream, parts, source)
    found = {r["as_of"]: r for r in jobs.sliding_distinct(spark, out).collect()}
    rows = reads.select("plate", "read_at", "received_at").toPandas()
    quarter, day = pd.Timedelta("15min"), pd.Timedelta("24h")
    t, last, moments = rows["read_at"].min().ceil("15min"), rows["received_at"].max(), 0
    while t <= last:
        counted = rows[(rows["received_at"] < t) & (rows["read_at"] < t) & (rows["read_at"] >= t - day)]
        assert (t.to_pydatetime() in found) == (len(counted) > 0)
        if len(counted):
            true = counted["plate"].nunique(dropna=False)
            assert found[t.to_pydatetime()]["reads"] == len(counted)
            assert abs(found[t.to_pydatetime()]["f0_estimate"] - true) <= max(5, 0.1 * true)
        moments, t = moments + (len(counted) > 0), t + quarter
    assert len(found) == moments


@pytest.mark.parametrize("run", [jobs.sliding_stream, jobs.kmv_stream, jobs.plate_count_stream, jobs.hourly_stream, jobs.daily_kmv_stream])
def test_a_checkpoint_without_its_output_is_refused(spark, arrivals, run):
    _, source, _ = arrivals
    folder = fresh_folder(spark, "test_moved_output")
    run(jobs.read_stream(spark, source, 4), f"{folder}/checkpoint", f"{folder}/out")
    with pytest.raises(ValueError, match="doesn't hold"):
        run(jobs.read_stream(spark, source, 4), f"{folder}/checkpoint", f"{folder}/new")
    with pytest.raises(ValueError, match="another stream"):
        run(jobs.read_stream(spark, source, 4), f"{folder}/second", f"{folder}/out")


def test_wall_clock_round_trip_ignores_session_time_zone(spark):
    import datetime

    # Made-up wall-clock times around a daylight-saving change in New York.
    times = [datetime.datetime(2026, 3, 8, 2, 30), datetime.datetime(2026, 11, 1, 1, 30), datetime.datetime(2026, 1, 5, 0, 0, 1)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = [r["back"] for r in df.select(jobs.instant_wall_clock(jobs.wall_clock_instant("t")).alias("back")).collect()]
        micros = [r["m"] for r in df.select(F.unix_micros(jobs.wall_clock_instant("t")).alias("m")).collect()]
        hours = [r["h"] for r in df.select(jobs._hour_start(F.col("t")).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = datetime.datetime(1970, 1, 1)
    assert ny == times
    assert micros == [(t - epoch) // datetime.timedelta(microseconds=1) for t in times]
    assert hours == [t.replace(minute=0, second=0, microsecond=0) for t in times]
