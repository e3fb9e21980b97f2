"""PDF decoders that extract per-page text from a file's bytes."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    decode,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    when,
)

from prosemill.functions.binding import let

# PDF syntax: the start of a stream dictionary, a show-text (Tj) operation and a string escape.
_STREAM_START = r"(?d)<< /Length \d++ (?=.*>>\nstream\n)"
_SHOW_TEXT_OPERATION = r"(?d)\n\((.*)\) Tj(?: T\*)?(?=\n|\z)"
_STRING_ESCAPE = r"\\([()\\])"

PageReader = Callable[[bytes], Iterable[str | None]]


@dataclass(frozen=True)
class Decoder:
    """Two-step PDF decoder, so jobs that only count or probe pages can skip most text extraction.

    ``split_pages`` maps a file's bytes to an array with one element per page, or to null if the
    file is unreadable. ``page_text`` maps an element to its text, or to null if it is corrupt.
    """

    split_pages: Callable[[Column], Column]
    page_text: Callable[[Column], Column]


def _split_plain_pages(content: Column) -> Column:
    def split_streams(pdf_source: Column) -> Column:
        trailer = substring_index(pdf_source, "trailer", -1)
        is_readable = (
            pdf_source.startswith("%PDF-")
            & trailer.rlike(r"%%EOF[\r\n]*+\z")
            & ~trailer.contains("/Encrypt")
        )
        streams = F.filter(split(pdf_source, _STREAM_START), lambda _, index: index > 0)
        return when(is_readable, streams)

    return let(decode(content, "ISO-8859-1"), split_streams)


def _extract_plain_page_text(page: Column) -> Column:
    stream_dict = substring_index(page, "\n", 1)
    stream = substring_index(page, "\nendstream", 1)
    escaped_text = array_join(
        regexp_extract_all(stream, lit(_SHOW_TEXT_OPERATION), 1), "\n"
    )
    return when(
        ~stream_dict.contains("/Filter"),
        regexp_replace(escaped_text, _STRING_ESCAPE, "$1"),
    )


# JVM-only decoder for plain PDFs: one uncompressed stream per page, one Latin-1 string per line.
# Compressed streams and embedded fonts require a parser wrapped with python_decoder.
PLAIN_DECODER = Decoder(_split_plain_pages, _extract_plain_page_text)


def python_decoder(read_pages: PageReader) -> Decoder:
    """Build a decoder that runs a Python PDF parser in an Arrow UDF.

    ``read_pages`` returns one text per page, with ``None`` for a corrupt page, and raises if the
    file is unreadable. Only ``ImportError`` and ``MemoryError`` fail the job, since they indicate
    a problem with the environment rather than the file.
    """

    def decode_file(content: bytes | None) -> list[bytes | None] | None:
        if content is None:
            return None
        try:
            # Parsers can return lone surrogates, which are invalid in a UTF-8 column.
            return [
                None if text is None else text.encode("utf-8", "replace")
                for text in read_pages(content)
            ]
        except (ImportError, MemoryError):
            raise
        except Exception:
            return None

    def decode_batch(contents):
        return pa.array(
            [decode_file(content.as_py()) for content in contents],
            pa.list_(pa.string()),
        )

    def split_pages(content: Column) -> Column:
        return arrow_udf(decode_batch, "array<string>")(content)

    return Decoder(split_pages, lambda page: page)


def read_with_pypdf(content: bytes) -> Iterable[str | None]:
    """Yield each page's text from any PDF. Requires the optional ``pypdf`` package on executors."""
    from pypdf import PdfReader

    for page in PdfReader(io.BytesIO(content)).pages:
        try:
            yield page.extract_text()
        except Exception:
            yield None
