"""Jobs run again, object paths, catalog types and reports, on small made-up inputs."""

import datetime as dt

import pytest

from carteira.operators.approx import sample_audit_rows
from carteira.session import read_table
from tests.oracle import rows_of

HEADER = "Código,Ação,Tipo,Qtde. Teórica,Part. (%),ingestion_type\n"
LINE = 'AAAA3,ALFA,ON,1.500,"60,125",daily\n'
KEY = "raw/XAAA/20250701_raw_file.csv"


def test_sample_does_not_depend_on_how_rows_are_stored(spark, sf001):
    detail = read_table(spark, sf001, "portfolio_detail")
    samples = [rows_of(sample_audit_rows(detail.repartition(n)).collect()) for n in (1, 7)]
    assert samples[0] == samples[1]
    assert 0.005 < len(samples[0]) / detail.count() < 0.015


def test_sample_counts_copies_in_small_parts(spark):
    detail = spark.range(100).selectExpr("id % 40 AS codigo", "concat('X', id % 4) AS index_code")
    sample = sample_audit_rows(detail, fraction=1.0, rows_a_task=10)
    assert sample.rdd.getNumPartitions() == 11
    assert rows_of(sample.collect()) == rows_of(detail.collect())
