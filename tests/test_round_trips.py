"""What pages hold reaches the tables: line breaks in cells, repeated headers, columns nobody expected.

All pages and files here are made up for the tests.
"""

import datetime
from carteira.plans.tables import replace_partitions
from carteira.sources.csv_text import explode_lines, parse_objects
from carteira.workspace import Workspace

TABLE = '<table class="table table-responsive-sm table-responsive-md">'
HEADERS = ["Código", "Ação", "Tipo", "Qtde. Teórica", "Part. (%)"]
PAGE_SCHEMA = "page_id long, run_id string, index_code string, ingestion_type string, fetched_at timestamp, http_status int, html string"


def page(headers, rows):
    cells = lambda tag, row: "".join(f"<{tag}>{c}</{tag}>" for c in row)
    body = "".join(f"<tr>{cells('td', r)}</tr>" for r in rows)
    return f"{TABLE}<thead><tr>{cells('th', headers)}</tr></thead><tbody>{body}</tbody></table>"


def pages_of(spark, *tables):
    at = datetime.datetime(2025, 7, 1, 15)
    rows = [(i, "20250701T120000-ab", "XAAA", kind, at, 200, page(*t)) for i, (kind, t) in enumerate(tables)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_records_end_outside_quotes(spark):
    body = '﻿a,b\r\n"x\ny",1\r\n"p""\r\nq",\r\n"open,2\nz"z,"3"\n'
    lines = explode_lines(parse_objects(spark.createDataFrame([(body,)], "body string"))).collect()
    assert [r["fields"] for r in lines] == [["x\ny", "1"], ['p"\r\nq', None], ['"open', "2"], ['z"z', "3"]]


def test_write_tasks_grow_with_the_data(spark):
    ws = Workspace(spark, "sizes")
    rows = spark.range(60_000).selectExpr(
        "concat('T', id) AS codigo", "sha2(string(id), 256) AS acao", "'20250701' AS anomesdia", "'daily' AS ingestion_type",
        "CASE WHEN id % 3 = 0 THEN concat('X', id % 5) ELSE 'XHOT' END AS index_code",
    )
    files = {}
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "500k")
        for name, part in (("small", rows.limit(600)), ("large", rows)):
            table = ws.detail_table(name)
            replace_partitions(part, table)
            files[name] = spark.table(table).select("index_code", "_metadata.file_path").distinct().groupBy("index_code").count()
            files[name] = {r["index_code"]: r["count"] for r in files[name].collect()}
            assert spark.table(table).count() == part.count()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert files["small"]["XHOT"] == 1
    assert files["large"]["XHOT"] > 3
