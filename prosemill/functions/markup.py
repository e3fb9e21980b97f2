"""Cleaners that turn the two OCR output dialects into one line of prose.

A cleaner is an ordered tuple of rules, and each rule is one native expression. Order matters, and
so do the quirks (bold text is deleted, ``### x`` keeps one mark): they define the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    concat,
    left,
    lit,
    regexp_count,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from prosemill.functions.binding import let
from prosemill.functions.text import (
    SPACE,
    collapse_whitespace,
    join_lines,
    normalize_newlines,
)

# Java regex flags that say how far a dot reaches. Only LF ends a line.
_WITHIN_LINE = "(?d)"
_ACROSS_LINES = "(?s)"
_ACROSS_LINES_ANY_CASE = "(?siu)"

# The white space after a heading marker, as much of it as leaves a line end to follow.
_HEADING_SPACE = rf"(?:{SPACE}*+(?=.*+\n)|{SPACE}*(?=\n))"
_ABSTRACT = r"(?s)\\begin\{abstract\}(.*?)\\end\{abstract\}"
_COMMAND = r"\\[a-zA-Z]++"
_ARGUMENTS = r"(?:\{[^}\n]*+\})*+"
_INNERMOST_BRACES = r"\{[^{}]*+\}"


@dataclass(frozen=True)
class Rule:
    """One named cleaning step.

    A rule that never looks beyond a line may name a ``trigger``, a literal without which it leaves
    a line alone. Most lines of prose are then spared its regex.
    """

    name: str
    apply: Callable[[Column], Column]
    trigger: str | None = None


def delete_rule(name: str, pattern: str) -> Rule:
    """A rule that deletes every match of a Java regex."""
    # On long texts this beats regexp_replace, which copies what stays one character at a time.
    return Rule(name, lambda text: array_join(split(text, pattern), ""))


def replace_rule(
    name: str, pattern: str, replacement: str = "", trigger: str | None = None
) -> Rule:
    """A rule that replaces every match of a Java regex."""
    return Rule(name, lambda text: regexp_replace(text, pattern, replacement), trigger)


def _delimited_span_rule(
    name: str, opener: str, closer: str, reach: str, keep_body: bool = False
) -> Rule:
    """Delete from each literal ``opener`` to the next match of ``closer`` within reach.

    Once an opener has no closer, no later opener within reach has one either. The second branch
    takes that whole stretch and puts it back, which keeps thousands of open brackets linear.
    """
    literal = re.escape(opener)
    pattern = f"{reach}{literal}(?:(.*?){closer}|(?<=({literal}))(.*+))"
    trigger = opener if reach == _WITHIN_LINE else None
    return replace_rule(name, pattern, "$1$2$3" if keep_body else "$2$3", trigger)


def _bounded_replace_rule(
    name: str,
    closer: str,
    closed: tuple[str, str],
    unclosed: str = "",
    trigger: str | None = None,
) -> Rule:
    """Apply the ``closed`` pattern and replacement up to the last ``closer``.

    Beyond it, only matches of ``unclosed`` are deleted. No opener then searches in vain, which
    keeps thousands of open ones linear.
    """

    def apply(text: Column) -> Column:
        def both_parts(tail: Column) -> Column:
            head = regexp_replace(left(text, F.length(text) - F.length(tail)), *closed)
            return concat(
                head, regexp_replace(tail, unclosed, "") if unclosed else tail
            )

        return let(substring_index(text, closer, -1), both_parts)

    return Rule(name, lambda text: let(text, apply), trigger)


def _heading_rule(name: str, marker: str) -> Rule:
    """Delete a marker at the start of a line, with the white space after it.

    An empty heading takes the next line as its text, so a marker right where the previous match
    ended stays. The marker leads the pattern because Java finds a literal faster than a line start.
    """
    return delete_rule(
        name, rf"(?dm){marker}(?<=^{marker})(?<!\n\G{marker}){_HEADING_SPACE}"
    )


def _paragraph_rule(name: str, label: str) -> Rule:
    """Delete from ``label:``, in any case, to the next blank line or the end of the text."""
    return delete_rule(
        name, rf"{_ACROSS_LINES_ANY_CASE}{re.escape(label)}:{SPACE}*+.*?(?=\n\n|\z)"
    )


def markdown_rules(caption_word: str = "Gambar") -> tuple[Rule, ...]:
    """The twelve Markdown rules. ``caption_word`` is what figure captions start with."""
    caption = rf"(?d){re.escape(caption_word)} \p{{Nd}}+\..*"
    return (
        delete_rule("front_matter", r"(?s)\A---.*?---"),
        delete_rule("title_marker", rf"(?d)\A#{_HEADING_SPACE}"),
        _heading_rule("h4_marker", "####"),
        _heading_rule("h2_marker", "##"),
        replace_rule("bold_spans", r"(?d)\*\*.*?\*\*", trigger="**"),
        replace_rule("inline_math", r"(?d)\$.*?\$", trigger="$"),
        _delimited_span_rule("bracket_citations", "[", r"\]", _WITHIN_LINE),
        _delimited_span_rule("parentheticals", "(", r"\)", _WITHIN_LINE),
        replace_rule("figure_captions", caption, trigger=caption_word),
        # The loop over rows is possessive: a plain one overflows the stack on long tables.
        delete_rule("tables", r"(?d)\|.*\|(?:\n\|[-:| ]+\|)?(?:\n\|.*\|)*+"),
        _delimited_span_rule("keywords", "Keywords:", r"(?=\n\n)", _ACROSS_LINES),
        Rule("whitespace", collapse_whitespace),
    )


def mmd_rules(
    abstract_label: str = "ABSTRAK", keywords_label: str = "Kata kunci"
) -> tuple[Rule, ...]:
    """The eleven rules for LaTeX-flavoured Markdown, with the corpus language's labels."""
    labelled = f"{re.escape(abstract_label)}: $1"
    return (
        _delimited_span_rule(
            "title", r"\title{", r"\}", _ACROSS_LINES_ANY_CASE, keep_body=True
        ),
        _delimited_span_rule("author", r"\author{", r"\}", _ACROSS_LINES),
        _bounded_replace_rule("abstract", r"\end{abstract}", (_ABSTRACT, labelled)),
        _paragraph_rule("keywords", "Keywords"),
        _paragraph_rule("local_keywords", keywords_label),
        _delimited_span_rule("footnotes", r"\footnotetext{", r"\}", _ACROSS_LINES),
        _bounded_replace_rule(
            "commands", "}", (_COMMAND + _ARGUMENTS, ""), _COMMAND, trigger="\\"
        ),
        delete_rule("asterisks", r"\*"),
        delete_rule("heading_marks", f"#(?<!##)#*+{SPACE}"),
        delete_rule("code_blocks", "(?s)```.*?```"),
        Rule("join_lines", join_lines),
    )


MARKDOWN_RULES = markdown_rules()
MMD_RULES = mmd_rules()
BRACE_RULE = delete_rule("brace_groups", _INNERMOST_BRACES)
MMD_AND_BRACE_RULES = (*MMD_RULES, BRACE_RULE)


def apply_rules(text: Column, rules: Iterable[Rule]) -> Column:
    """Run the rules in order, each on what the earlier ones left. Null stays null."""
    for line_by_line, neighbours in groupby(
        rules, key=lambda rule: rule.trigger is not None
    ):
        if line_by_line:
            text = array_join(
                reduce(_apply_to_lines, neighbours, split(text, "\n")), "\n"
            )
        else:
            text = reduce(lambda whole, rule: rule.apply(whole), neighbours, text)
    return text


def _apply_to_lines(lines: Column, rule: Rule) -> Column:
    return transform(
        lines,
        lambda line: when(line.contains(rule.trigger), rule.apply(line)).otherwise(
            line
        ),
    )


def clean_markdown(text: Column) -> Column:
    """Markdown as one line of prose."""
    return apply_rules(text, MARKDOWN_RULES)


def clean_mmd(text: Column) -> Column:
    """LaTeX-flavoured Markdown as one line of prose; leftover braces stay."""
    return apply_rules(text, MMD_RULES)


def clean_file(body: Column, rules: Iterable[Rule]) -> Column:
    """Run the rules on a file's content, whichever line ends it was saved with."""
    return apply_rules(normalize_newlines(body), rules)


def remove_braces(text: Column) -> Column:
    """Delete the innermost ``{...}`` groups in one pass, without trimming."""
    return BRACE_RULE.apply(text)


def count_brace_groups(text: Column) -> Column:
    """How many groups :func:`remove_braces` deletes."""
    return regexp_count(text, lit(_INNERMOST_BRACES)).cast("bigint")


def remove_nested_braces(text: Column) -> Column:
    """Repeat :func:`remove_braces` until nothing changes: a struct of ``text`` and ``passes``."""

    def state(current: Column, passes: Column, changing: Column) -> Column:
        return struct(
            current.alias("text"), passes.alias("passes"), changing.alias("changing")
        )

    def run_pass(done: Column, _: Column) -> Column:
        def compare(stripped: Column) -> Column:
            changed = stripped != done["text"]
            return state(stripped, done["passes"] + changed.cast("int"), changed)

        return when(
            done["changing"], let(remove_braces(done["text"]), compare)
        ).otherwise(done)

    def run_series(done: Column, length: Column) -> Column:
        series = aggregate(array_repeat(lit(0), length), done, run_pass)
        return when(done["changing"], series).otherwise(done)

    # A fold cannot stop early, and copies its state at every step. Passes therefore come in series
    # of growing length, which together outlast the deepest nesting that a string can hold.
    lengths = lit([4**power for power in range(1, 16)])
    start = state(text, lit(0), lit(True))
    return aggregate(
        lengths, start, run_series, lambda done: done.dropFields("changing")
    )
