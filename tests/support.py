"""Shared helpers for building test data and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.schemas import FILES_SCHEMA, TABLE_SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# Synthetic sentences that mix real stop words with filler.
INDONESIAN_TEXT = (
    "Kajian ini dan sebab yang ada di dalam rumah adalah contoh untuk uji."
)
ENGLISH_TEXT = "The aim of the study is to show that it works with the data."
DAMAGED_PAGE = None

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(**offset: float) -> datetime:
    """Return ``START_TIME`` (2025-03-01 UTC) plus the given ``timedelta`` offset."""
    return START_TIME + timedelta(**offset)


def make_pdf(*pages: str | None, trailer: bytes = b"") -> bytes:
    """Build an uncompressed PDF from page texts; pass ``DAMAGED_PAGE`` for a corrupt page."""
    parts = [b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n"]
    for page_number, page in enumerate(pages, start=1):
        escaped = (
            (page or "").replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        )
        text_operators = (
            [f"({line}) Tj T*" for line in escaped.split("\n")] if page else []
        )
        stream = "\n".join(["BT", *text_operators, "ET"]).encode("latin-1")
        invalid_filter = b"/Filter /Lost " if page is DAMAGED_PAGE else b""
        parts.append(
            b"%d 0 obj\n<< /Length %d %b>>\nstream\n%b\nendstream\nendobj\n"
            % (page_number, len(stream), invalid_filter, stream)
        )
    return b"".join(parts) + b"trailer\n<< /Root 1 0 R " + trailer + b">>\n%%EOF\n"


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = map(str.split, schema.split(","))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or a corpus table name."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def make_file_rows(contents: dict[str, bytes | None]) -> list[tuple]:
    return [
        (path, START_TIME, len(content or b""), content)
        for path, content in contents.items()
    ]


def make_file_df(spark: SparkSession, contents: dict[str, bytes | None]) -> DataFrame:
    return make_df(spark, make_file_rows(contents), FILES_SCHEMA)


def make_tree(root: Path, contents: dict[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_tree(root: Path | str) -> dict[str, bytes]:
    """Return file contents by path relative to ``root``, excluding ``_prosemill`` metadata."""
    relative_paths = (
        path.relative_to(root) for path in Path(root).rglob("*") if path.is_file()
    )
    data_paths = (path for path in relative_paths if path.parts[0] != "_prosemill")
    return {str(path): Path(root, path).read_bytes() for path in data_paths}


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at(owner: object, name: str, call: int = 1, before: Callable | None = None):
    """Patch ``owner.name`` to raise :class:`Stopped` from call number ``call`` onward.

    If given, ``before`` runs in place of the original function before the exception is raised.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if before:
            before(*args, **kwargs)
        raise Stopped(name)

    with mock.patch.object(owner, name, failing_wrapper):
        yield


@contextmanager
def watch_batches(rows: DataFrame):
    """Record the size in bytes of each batch passed to any ``mapInArrow`` function."""
    batch_sizes = rows.sparkSession.sparkContext.accumulator(
        [], AddingAccumulatorParam([])
    )
    original = type(rows).mapInArrow

    def record_batch_size(batch):
        batch_sizes.add([batch.nbytes])
        return batch

    def patched_map_in_arrow(self, func, schema):
        return original(
            self, lambda batches: func(map(record_batch_size, batches)), schema
        )

    with mock.patch.object(type(rows), "mapInArrow", patched_map_in_arrow):
        yield batch_sizes


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def evaluate_column_function(
    spark: SparkSession, func, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark, list(enumerate(values)), f"number int, value {data_type}"
    ).repartition(4)
    results = df.select("number", func(col("value")).alias("result")).toArrow()
    return results.sort_by("number")["result"].to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a float tolerance."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        for name, left, right in zip(
            actual.schema.names, actual_row, expected_row, strict=True
        ):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9), (
                    name,
                    actual_row[0],
                )
            else:
                assert left == right, (name, actual_row[0])
