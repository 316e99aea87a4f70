"""Rows that await publication, and indices that follow others."""

from pyspark.sql import functions as F

from carteira.operators.lookalikes import alike_portfolios
from carteira.operators.misreads import misread_rows, published_around
from carteira.session import read_table

DETAIL = (
    "index_code string, anomesdia string, ingestion_type string, codigo string, qtde_teorica long, "
    "percentual_participacao double"
)
INCOMING = "row_id long, index_code string, anomesdia string, codigo string, qtde_teorica long, percentual_participacao double"
NOTICES = (
    "notice_id long, published_at timestamp, index_code string, event_ref string, kind string, status string, "
    "effective_date date, codigo string, factor double"
)


def tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("incoming_rows", "row_reviews", "portfolio_detail", "index_notices")]


def test_misread_rows_are_told_from_changes_in_portfolios_held_out(spark, sf001):
    rows, reviews, detail, notices = tables(spark, sf001)
    found = misread_rows(rows, reviews, detail, notices)
    assert found.count() == rows.count() == found.select("row_id").distinct().count()
    held = found.filter("held_out").join(reviews, "row_id").select("misread", (F.col("verdict") == "error").alias("error")).collect()
    both = sum(r["misread"] and r["error"] for r in held)
    assert sum(r["error"] for r in held) >= 5
    assert both >= 0.9 * sum(r["error"] for r in held) and both >= 0.9 * sum(r["misread"] for r in held)


def test_values_around_a_day_leave_out_the_day_itself(spark):
    detail = spark.createDataFrame([
        ("XAAA", "20240102", "daily", "AAAA3", 10, 1.0), ("XAAA", "20240103", "daily", "AAAA3", None, 1.5),
        ("XAAA", "20240104", "daily", "AAAA3", 77, 7.7), ("XAAA", "20240105", "quarter", "AAAA3", 88, 8.8),
        ("XAAA", "20240108", "daily", "AAAA3", 20, 2.0), ("XBBB", "20240103", "daily", "AAAA3", 99, 9.9),
    ], DETAIL)
    rows = spark.createDataFrame([
        (1, "XAAA", "20240104", "AAAA3", 5, 0.5), (2, "XAAA", "20240104", "AAAA3", 5, 0.5), (3, "XAAA", "20240101", "AAAA3", 5, 0.5),
        (4, "XAAA", "20240109", "AAAA3", 5, 0.5), (5, "XAAA", "20240104", "NEWW3", 5, 0.5), (6, "XAAA", "no day", None, None, None),
    ], INCOMING)
    found = {
        r["row_id"]: (r["day_before"], r["qtde_before"], r["weight_before"], r["qtde_after"], r["weight_after"])
        for r in published_around(rows, detail).collect()
    }
    between, nothing = ("20240102", 10, 1.5, 20, 2.0), (None,) * 5
    assert found == {
        1: between, 2: between, 3: (None, None, None, 10, 1.0), 4: ("20240108", 20, 2.0, None, None), 5: nothing, 6: nothing,
    }


def test_without_verdicts_of_both_kinds_nothing_is_claimed(spark):
    rows = spark.createDataFrame([(1, "XAAA", "20240104", "AAAA3", 5, 0.5), (2, None, None, None, None, None)], INCOMING)
    detail, notices = spark.createDataFrame([], DETAIL), spark.createDataFrame([], NOTICES)
    for verdicts in ([], [(1, "correct"), (2, "correct"), (3, "error"), (1, None)]):
        reviews = spark.createDataFrame(verdicts, "row_id long, verdict string")
        assert [r["misread"] for r in misread_rows(rows, reviews, detail, notices).collect()] == [None, None]
    assert misread_rows(rows.limit(0), reviews, detail, notices).count() == 0


def test_portfolios_are_alike_where_one_holds_most_of_the_smaller(spark):
    held = {
        "A": range(10), "B": range(2, 12), "C": range(3, 13), "D": range(100), "E": [5], "F": [5], "G": range(200, 205),
        "H": [200, 201, 202, 203, 300, 301],
    }
    rows = [(code, day, f"T{t}") for code, own in held.items() for t in own for day in ("20240102", "20240103")]
    members = spark.createDataFrame(rows + [("Z", "20240104", "T1")], "index_code string, anomesdia string, codigo string")
    found = {(r["small"], r["large"], r["shared"]) for r in alike_portfolios(members).filter("anomesdia = '20240103'").collect()}
    expected = set()
    for a, own in held.items():
        for b, other in held.items():
            shared = len(set(own) & set(other))
            if (len(own), a) < (len(other), b) and 5 * shared >= 4 * len(own):
                expected.add((a, b, shared))
    assert found == expected and ("G", "H", 4) in found and ("A", "C", 7) not in found
