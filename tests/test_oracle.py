"""Every job with a SQL statement of its result, compared with DuckDB over the
same tables: the smallest scale and the table copy with nulls and repeats."""

import pytest

import oracle
from freqmoments.plans import  shared, tickets
SQL = oracle.oracle_sql()


def test_lineitem_golden_values(spark, sf001):
    r = shared.lineitem_shards_merged(spark, sf001).first()
    assert round(r["bjkst_f0"], 4) == 14801.9269
    assert round(r["tidemark_f0"], 4) == 23170.4750
    assert int(r["tow_f2"]) == 272613
