"""Streams read a table whether it is one file or a folder of part files."""

import pytest

from carteira import entrypoints as q
from carteira.session import read_table
from carteira.workspace import Workspace
from tests.oracle import rows_of


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (q.arrival_dedup_stream, "arrival_messages"),
        (q.late_arrival_monitor, "landed_files"),
        (q.page_stream_extraction, "index_pages"),
    ],
)
def test_table_in_several_files_streams_the_same_rows(spark, sf001, query, table):
    folder = Workspace(spark, "folder_stream").path("tables")
    read_table(spark, sf001, table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    want = rows_of(query(spark, sf001).collect())
    assert want and rows_of(query(spark, folder).collect()) == want
