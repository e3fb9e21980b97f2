"""Fingerprints for detecting changes to a job's input and settings across restarts."""

from __future__ import annotations

import hashlib
from dataclasses import fields, is_dataclass
from functools import partial
from types import CodeType, FunctionType, MethodType
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

_MAX_DEPTH = 12


def fingerprint_rows(df: DataFrame) -> str:
    """Return a fingerprint of all values in a DataFrame, independent of row order."""
    row_hash = xxhash64(*(expr for name in df.columns for expr in (name, isnull(name))))
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(20, 0)"))
    ).first()
    return f"{row_count} rows, {int(hash_sum or 0) % (1 << 64):016x}"


def fingerprint_listing(files: DataFrame) -> str:
    """Fingerprint file paths, sizes and modification times without reading file contents."""
    metadata_columns = [
        name for name in ("path", "length", "modified_at") if name in files.columns
    ]
    return fingerprint_rows(files.select(metadata_columns))


def fingerprint_setting(setting: Any) -> str:
    """Return a fingerprint of a decoder, judge or rule set that is stable across processes.

    The hash covers dataclass fields with ``compare=True``, DataFrames, and functions along with the
    plain values in their closures. Other objects may hold mutable state, so only their type is
    hashed.
    """
    return hashlib.sha256(
        repr(_canonicalize(setting, _MAX_DEPTH)).encode()
    ).hexdigest()[:16]


def _canonicalize(value: Any, depth: int) -> Any:
    if value is None or isinstance(value, str | bytes | int | float):
        return value
    if isinstance(value, DataFrame):
        return fingerprint_rows(value)
    name = getattr(value, "__qualname__", type(value).__qualname__)
    return name, [
        _canonicalize(component, depth - 1)
        for component in (_get_components(value) if depth else ())
    ]


def _get_components(value: Any) -> tuple:
    if isinstance(value, tuple):
        return value
    if is_dataclass(value) and not isinstance(value, type):
        return tuple(
            getattr(value, field.name) for field in fields(value) if field.compare
        )
    if isinstance(value, partial):
        return value.func, value.args, *sorted(value.keywords.items())
    if isinstance(value, FunctionType | MethodType):
        closure_values = (cell.cell_contents for cell in value.__closure__ or ())
        return value.__code__, value.__defaults__, *closure_values
    if isinstance(value, CodeType):
        return value.co_code, value.co_names, value.co_consts
    return ()
