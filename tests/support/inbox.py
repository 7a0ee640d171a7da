"""Test helper for feeding a streaming file source one file at a time."""

from pathlib import Path

import pyarrow.parquet as pq

from cashloom.sources.streams import read_stream
from tests.support.rows import create_arrow_table


class Inbox:
    """Landing directory for a single table's Parquet files, read as a stream."""

    def __init__(self, spark, folder: Path, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = read_stream(spark, str(folder), table)

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        temp_path = self.folder / "_unfinished"
        pq.write_table(create_arrow_table(self.table, rows), temp_path)
        temp_path.rename(self.folder / f"{file_index}.parquet")
