"""Parse raw responses from the language model and the OCR service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, struct, when

from prosemill.functions.binding import let
from prosemill.functions.strict_json import (
    get_boolean_member,
    has_member,
    get_integer_member,
    is_json,
    parse_json_object,
    get_string_member,
)
from prosemill.functions.text import strip

# Only try the first opening tag: if it is unclosed, all later ones are too.
_OUTPUT_ELEMENT = r"(?s)\A(?>.*?<output>)(.*?)</output>"


def parse_verdict(reply: Column) -> Column:
    """Parse a model reply into a struct of ``basis`` and ``is_relevant``.

    ===========  ==========================================  ============================
    basis        reply                                       is_relevant
    ===========  ==========================================  ============================
    failed       null                                        false
    json         an object with a boolean ``answer``         that answer
    not_boolean  an object with any other ``answer``         null
    no_answer    any other JSON                              false
    fallback     not JSON                                    whether it contains ``true``
    ===========  ==========================================  ============================
    """

    def build_verdict(basis: str, is_relevant: Column | bool | None) -> Column:
        is_relevant_col = lit(is_relevant).cast("boolean")
        return struct(lit(basis).alias("basis"), is_relevant_col.alias("is_relevant"))

    def classify_reply(members: Column) -> Column:
        answer = get_boolean_member(members, "answer")
        return (
            when(reply.isNull(), build_verdict("failed", False))
            .when(answer.isNotNull(), build_verdict("json", answer))
            .when(has_member(members, "answer"), build_verdict("not_boolean", None))
            .when(is_json(reply), build_verdict("no_answer", False))
            .otherwise(build_verdict("fallback", reply.rlike("(?i)true")))
        )

    return let(parse_json_object(reply), classify_reply)


def unwrap_output_tag(reply: Column) -> Column:
    """Return the stripped body of the first ``<output>`` element, or the reply if it has none."""
    body = strip(regexp_extract(reply, _OUTPUT_ELEMENT, 1))
    return when(reply.rlike(_OUTPUT_ELEMENT), body).otherwise(reply)


def job_id(submission_reply: Column) -> Column:
    """Extract the OCR job ID from an upload response. Null if the upload was rejected."""
    return get_string_member(parse_json_object(submission_reply), "pdf_id")


def job_decision(poll_reply: Column) -> Column:
    """Return a struct of ``status`` and ``num_pages`` if the job status is terminal, else null."""

    def extract_terminal_status(members: Column) -> Column:
        status = get_string_member(members, "status")
        num_pages = get_integer_member(members, "num_pages")
        is_terminal = status.isin("completed", "error")
        return when(
            is_terminal, struct(status.alias("status"), num_pages.alias("num_pages"))
        )

    # Most polls report a job that is still running. Skip JSON parsing unless the reply contains
    # a terminal status or an escape sequence that could encode one.
    may_be_terminal = (
        poll_reply.contains("completed")
        | poll_reply.contains("error")
        | poll_reply.contains("\\")
    )
    return when(
        may_be_terminal, let(parse_json_object(poll_reply), extract_terminal_status)
    )
