"""Jobs whose result has no SQL statement, checked against brute force."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import brute
from freqmoments.plans import camera


@pytest.fixture(scope="module")
def plates(data_root):
    return pq.read_table(f"{data_root}/sf0.001/camera_reads.parquet", columns=["plate"]).column("plate").to_pylist()


def test_approximate_distinct_is_within_three_errors(spark, sf001):
    r = camera.approximate_distinct_check(spark, sf001).first()
    assert abs(r["f0_approx"] / r["exact"] - 1) <= 0.15
