"""Scalar parsers, day keys and header normalisation on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carteira.functions.dates import local_day_key
from carteira.functions.headers import normalize_header, normalize_headers
from carteira.functions.numbers import parse_decimal_comma, parse_grouped_integer

GROUPED = [
    ("4.394.835.131", 4394835131), (" 2.000 ", 2000), ("-1.000", -1000), ("12.5", 125), ("12,5", None),
    ("n/d", None), ("9.223.372.036.854.775.808", None), ('"""1.234"""', 1234), ("", None), (None, None),
    ("9.223.372.036.854.775.807", 9223372036854775807),
]
DECIMAL = [
    ("2,875", 2.875), ("2.875", 2.875), ("-0,5", -0.5), ("1.234,5", None), ("2,5%", None), (None, None),
    (" 3,1 ", 3.1), ("abc", None),
]


def _eval(spark, values, fn, typ):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_grouped_integer(spark):
    got = _eval(spark, [v for v, _ in GROUPED], parse_grouped_integer, "string")
    assert got == [w for _, w in GROUPED]


def test_parse_decimal_comma(spark):
    got = _eval(spark, [v for v, _ in DECIMAL], parse_decimal_comma, "string")
    assert got == [w for _, w in DECIMAL]


def test_local_day_key_ignores_session_zone(spark):
    utc = dt.timezone.utc
    stamps = [
        (dt.datetime(2025, 7, 2, 2, 59, 59, tzinfo=utc), "20250701"),
        (dt.datetime(2025, 7, 2, 3, 0, 0, tzinfo=utc), "20250702"),
        (dt.datetime(2018, 1, 15, 2, 30, 0, tzinfo=utc), "20180115"),  # summer time then
    ]
    df = spark.createDataFrame([(s,) for s, _ in stamps], "ts timestamp")
    for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(local_day_key("ts")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [d for _, d in stamps], zone


@pytest.mark.parametrize(
    "raw,name",
    [
        ("Qtde. Teórica", "qtde_teorica"), ("Part. (%)", "percentual_participacao"), ("Código", "codigo"),
        ("Ação", "acao"), ("ingestion_type", "ingestion_type"), ("Qtde. Teorica", "qtde__teorica"),
        ("Part.(%)", "part____"), ("Preço Médio (R$)", "preco_medio__r__"), ("Nº", "no"),
        ("Part. (%)Acum.", "part_____acum_"), ("Qtde. Teo\u0301rica", "qtde__teorica"),
    ],
)
def test_normalize_header(raw, name):
    assert normalize_header(raw) == name


def test_colliding_headers_are_rejected():
    with pytest.raises(ValueError):
        normalize_headers(["Ação", "Acao"])
