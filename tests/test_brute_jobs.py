"""Jobs over the smallest tables against the same worked out row by row in Python."""

import datetime
from collections import Counter, defaultdict
from itertools import combinations

import brute
import pytest

from freqmoments.operators import tow
from freqmoments.plans import camera, frequencies, tickets


@pytest.fixture(scope="module")
def read_rows(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/camera_reads.parquet").collect()


@pytest.fixture(scope="module")
def ticket_rows(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/tickets.parquet").collect()


def test_last_sightings(spark, sf0001, read_rows, ticket_rows):
    current, seen = {}, defaultdict(list)
    for t in ticket_rows:
        if t["summons_id"] not in current or t["received_at"] > current[t["summons_id"]]["received_at"]:
            current[t["summons_id"]] = t
    for r in read_rows:
        seen[r["plate"]].append((r["read_at"], -r["read_id"], r["camera_id"]))
    found = {r["summons_id"]: r for r in tickets.last_sightings(spark, sf0001).collect()}
    assert set(found) == set(current)
    for summons, t in current.items():
        before = [s for s in seen[t["plate"]] if s[0] <= t["issued_at"]] if t["plate"] is not None else []
        at, order, place = max(before, default=(None, None, None))
        assert (found[summons]["read_at"], found[summons]["camera_id"]) == (at, place)
        assert found[summons]["read_id"] == (None if order is None else -order)


def test_join_skew(spark, sf0001, read_rows, ticket_rows):
    a, b = Counter(t["plate"] for t in ticket_rows), Counter(r["plate"] for r in read_rows)
    pairs = sorted(((-a[p] * b[p], p is None, p or "") for p in a if b[p]))
    total, running = -sum(n for n, _, _ in pairs), 0
    found = sorted(tickets.join_skew_plates(spark, sf0001).collect(), key=lambda r: r["rank"])
    assert len(found) == min(100, len(pairs))
    for rank, (row, (n, null, plate)) in enumerate(zip(found, pairs), 1):
        running -= n
        assert (row["rank"], row["plate"], int(row["pairs"])) == (rank, None if null else plate, -n)
        assert (row["join_share"], row["running_share"]) == pytest.approx((-n / total, running / total))


def test_weekly_cohorts(spark, sf0001, read_rows):
    weeks = defaultdict(set)
    for r in read_rows:
        day = r["read_at"].date()
        weeks[r["plate"]].add(day - datetime.timedelta(days=day.weekday()))
    want = Counter((min(own), week) for own in weeks.values() for week in own)
    found = {(r["cohort_week"], r["read_week"]): r for r in camera.weekly_cohorts(spark, sf0001).collect()}
    assert {k: r["plates"] for k, r in found.items()} == want
    assert all(r["retention"] == pytest.approx(want[k] / want[k[0], k[0]]) for k, r in found.items())


def test_moments_of_stored_frequencies(spark, sf0001, read_rows, ticket_rows):
    keys = {"camera_reads": [r["plate"] for r in read_rows], "tickets": [t["plate"] for t in ticket_rows]}
    keys["both"] = keys["camera_reads"] + keys["tickets"]
    found = {r["source"]: r for r in frequencies.frequency_table_moments(spark, sf0001).collect()}
    assert set(found) == set(keys)
    for source, own in keys.items():
        row = found[source]
        assert (row["n"], row["f0"], int(row["f2"])) == (len(own), brute.exact_f0(own), brute.exact_f2(own))
        assert row["bjkst_f0"] == pytest.approx(brute.bjkst(own, 1024, 5, 42))
        assert row["tidemark_f0"] == pytest.approx(brute.tidemark(own, 10, 42))
        assert int(row["tow_f2"]) == brute.tow(own, 60, 5, 42)


def test_narrow_shapes_of_a_wide_sketch(spark, sf0001, read_rows):
    own = [r["plate"] for r in read_rows]
    found = {(r["width"], r["depth"]): int(r["f2_estimate"]) for r in camera.tow_shapes(spark, sf0001).collect()}
    for shape in list(found)[::7]:
        assert found[shape] == brute.tow(own, *shape, 42), shape


def test_join_estimates_of_three_sites(spark):
    """Made-up keys of three sites: 2 by 1 counters give the mean of two products."""
    sites = {1: "aabbc", 2: "abcd", 3: "dde"}
    rows = [(site, key) for site, keys in sites.items() for key in keys]
    sketch = tow.tow_sketch(spark.createDataFrame(rows, "site_id long, key string"), "key", 2, 1, by=["site_id"])

    def counter(site, cell):
        return sum(1 - 2 * (brute.key_hash(42, 0, key) >> cell & 1) for key in sites[site])

    found = {(r["site_id_a"], r["site_id_b"]): float(r["join_estimate"]) for r in tow.tow_join_estimates(sketch, "site_id").collect()}
    assert found == {(a, b): sum(counter(a, c) * counter(b, c) for c in (0, 1)) // 2 for a, b in combinations(sites, 2)}
    other = tow.tow_sketch(spark.createDataFrame([(4, "a")], "site_id long, key string"), "key", 3, 1, by=["site_id"])
    with pytest.raises(Exception, match="parameters differ"):
        tow.tow_join_estimates(sketch.unionByName(other), "site_id").collect()
