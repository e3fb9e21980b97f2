"""Extract continuous prose in the corpus language from converted documents."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    ceil,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from prosemill.functions.binding import let
from prosemill.functions.language import StopWordRule
from prosemill.functions.markup import (
    MARKDOWN_RULES,
    Rule,
    clean_file,
    delete_rule,
    replace_rule,
)
from prosemill.functions.text import SPACE, normalize_newlines, strip

MIN_ENGLISH_WORDS = 2

# Patterns for whitespace within a line and for a non-blank line. Only LF is a line terminator.
_INLINE_WHITESPACE = rf"[{SPACE}&&[^\n]]*+"
_NON_BLANK_LINE = rf"{_INLINE_WHITESPACE}[^{SPACE}].*+"


def split_paragraphs(text: Column) -> Column:
    """Split text into runs of consecutive non-blank lines, each without its trailing newline."""
    return regexp_extract_all(
        text, lit(rf"(?dm)^{_NON_BLANK_LINE}(?:\n{_NON_BLANK_LINE})*+"), 0
    )


def drop_english(
    markdown: Column,
    rule: StopWordRule = StopWordRule(),
    min_words: int = MIN_ENGLISH_WORDS,
) -> Column:
    """Remove English paragraphs from Markdown.

    Returns a struct of the ``paragraphs`` and ``english_paragraphs`` counts and the remaining text
    as ``kept_markdown``. A paragraph is English if it has at least ``min_words`` English stop words
    and they outnumber the target language's, so ties and paragraphs with isolated English terms
    are kept. Each paragraph is scored on its full text.
    """
    full_text_rule = replace(rule, excerpt_chars=None)

    def should_keep(paragraph: Column) -> Column:
        return let(
            full_text_rule.score(paragraph),
            lambda score: (score.english_words < min_words)
            | (score.english_words <= score.target_words),
        )

    def summarize(paragraphs: Column, non_english: Column) -> Column:
        return struct(
            size(paragraphs).cast("bigint").alias("paragraphs"),
            (size(paragraphs) - size(non_english))
            .cast("bigint")
            .alias("english_paragraphs"),
            array_join(non_english, "\n\n").alias("kept_markdown"),
        )

    return let(
        split_paragraphs(normalize_newlines(markdown)),
        lambda paragraphs: let(
            F.filter(paragraphs, should_keep),
            lambda non_english: summarize(paragraphs, non_english),
        ),
    )


def _keep_sentence_lines(text: Column) -> Column:
    with_sentence_end = F.filter(
        split_paragraphs(text), lambda paragraph: paragraph.rlike(r"\p{L} *+[.?!]")
    )
    return array_join(with_sentence_end, "\n")


_FRONT_MATTER, *_MARKUP, _WHITESPACE = MARKDOWN_RULES
CONTINUOUS_TEXT_RULES = (
    delete_rule("byte_order_mark", r"\A\x{feff}"),
    _FRONT_MATTER,
    delete_rule("formulas", r"(?s)\$\$.*?\$\$"),
    delete_rule(
        "headings_and_page_numbers",
        rf"(?dm)^{_INLINE_WHITESPACE}(?:#.*+|[0-9]++{_INLINE_WHITESPACE}$)\n?",
    ),
    *_MARKUP,
    replace_rule("symbols", r"<br>|[#*_\\{}\p{S}\p{Co}]", " "),
    Rule("fragments", _keep_sentence_lines),
    _WHITESPACE,
)


def continuous_text(markdown: Column) -> Column:
    """Clean Markdown, also removing headings, page numbers, formulas, symbols and fragments.

    A fragment is a paragraph with no sentence ending, such as a title or an author list.
    """
    return clean_file(markdown, CONTINUOUS_TEXT_RULES)


def _drop_edge_lines(pages: Column, should_drop: Callable[[Column], Column]) -> Column:
    """Drop each page's first and last line if it matches ``should_drop``, then drop empty pages."""

    def trim_page(lines: Column) -> Column:
        return F.filter(
            lines, lambda line, i: ~(i.isin(0, size(lines) - 1) & should_drop(line))
        )

    return F.filter(transform(pages, trim_page), lambda lines: size(lines) > 0)


def _find_running_lines(pages: Column) -> Column:
    """Return the lines that start or end at least two pages and at least half of all pages."""
    edge_lines = transform(
        pages, lambda p: array_distinct(array(p[0], element_at(p, -1)))
    )
    offset = greatest(ceil(size(pages) / 2).cast("int") - 1, lit(1))

    def filter_frequent(sorted_lines: Column) -> Column:
        return F.filter(
            sorted_lines, lambda line, i: line == get(sorted_lines, i + offset)
        )

    return array_distinct(let(sort_array(flatten(edge_lines)), filter_frequent))


def remove_headers_and_footers(page_texts: Column) -> Column:
    """Remove page numbers and running headers and footers from one file's pages.

    Page numbers at the top or bottom of a page are removed first, which exposes the headers and
    footers. Returns a struct of the removed line counts, ``page_numbers`` and ``running_lines``,
    and the remaining lines joined with spaces as ``body_text``.
    """

    def count_lines(pages: Column) -> Column:
        return aggregate(
            pages, lit(0).cast("bigint"), lambda acc, lines: acc + size(lines)
        )

    def summarize(pages: Column, unnumbered_pages: Column) -> Column:
        body_pages = let(
            _find_running_lines(unnumbered_pages),
            lambda running_lines: _drop_edge_lines(
                unnumbered_pages, lambda line: array_contains(running_lines, line)
            ),
        )
        return let(
            flatten(body_pages),
            lambda lines: struct(
                (count_lines(pages) - count_lines(unnumbered_pages)).alias(
                    "page_numbers"
                ),
                (count_lines(unnumbered_pages) - size(lines)).alias("running_lines"),
                array_join(lines, " ").alias("body_text"),
            ),
        )

    def clean_pages(pages: Column) -> Column:
        unnumbered_pages = _drop_edge_lines(
            pages, lambda line: line.rlike(r"\A[0-9]++\z")
        )
        return let(
            unnumbered_pages, lambda remaining_pages: summarize(pages, remaining_pages)
        )

    def split_lines(page: Column) -> Column:
        return array_remove(transform(split(page, "\n"), strip), "")

    return let(transform(page_texts, split_lines), clean_pages)
