"""Read CSV files of any size in chunks split on record boundaries."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prosemill.functions.csv_records import RECORD, RECORD_END
from prosemill.functions.text import decode_utf8
from prosemill.operators.execution import get_target_parallelism
from prosemill.sources.folder_scan import repartition_by_file_size
from prosemill.sources.task_io import FileSystems

CHUNK_BYTES = 16 << 20
# Larger than any real document. Caps the buffer so that an unclosed quote cannot exhaust memory.
LONGEST_RECORD_BYTES = 256 << 20

_COMPLETE_RECORD_PATTERN = re.compile(f"{RECORD}{RECORD_END}".encode())
_CHUNK_SCHEMA = "path string, modified_at timestamp, first_record int, body binary"


def read_chunks(listing: DataFrame) -> DataFrame:
    """Read each ``path`` as one or more ``body`` chunks, each with its ``first_record`` index."""

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_systems = FileSystems()
        for file_row in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            fs, path = file_systems.resolve(file_row["path"][0].as_py())
            with fs.open(path) as file:
                for first_record, body in _split_into_chunks(file):
                    chunk_row = file_row.append_column(
                        "first_record", pa.array([first_record], "i4")
                    )
                    yield chunk_row.append_column("body", pa.array([body], pa.binary()))

    paths = repartition_by_file_size(listing).select("path", "modified_at")
    chunks = paths.mapInArrow(read_batches, _CHUNK_SCHEMA)
    # Only finding record boundaries needs a file in one task. Parallelize the expensive parsing.
    chunks = chunks.repartition(
        get_target_parallelism(listing.sparkSession), "path", "first_record"
    )
    return chunks.withColumn("body", decode_utf8(col("body")))


def _split_into_chunks(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Split after the last complete record of each block. Empty lines do not count as records."""
    buffer, first_record = b"", 0
    while block := file.read(CHUNK_BYTES):
        buffer += block
        offset = record_count = 0
        while match := _COMPLETE_RECORD_PATTERN.match(buffer, offset):
            record_count += match.end(1) > offset
            offset = match.end()
        if record_count:
            yield first_record, buffer[:offset]
            buffer = buffer[offset:]
            first_record = first_record + record_count
        elif len(buffer) > LONGEST_RECORD_BYTES:
            yield first_record, buffer
            buffer, first_record = b"", first_record + 1
    if buffer or not first_record:
        yield first_record, buffer
