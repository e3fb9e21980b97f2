"""Tests for the markup cleaning functions, using synthetic and deliberately malformed input."""

import random
import re
import time

import pytest
from pyspark.sql.functions import regexp_replace

from prosemill.functions import markup
from prosemill.functions.replies import unwrap_output_tag
from prosemill.functions.text import SPACE, WHITESPACE
from prosemill.queries import cleaning, cleaning_sql
from tests.awkward_corpus import (
    MARKDOWN_TOKENS,
    MMD_TOKENS,
    generate_text,
    write_tables,
)
from tests.support import (
    START_TIME,
    assert_same_table,
    evaluate_column_function,
    run_sql,
)

MARKDOWN_CASES = {
    "# Judul\nIsi teks.\n": "Judul Isi teks.",
    "---\nk: v\n---\n# Judul\nIsi": "# Judul Isi",
    "## Bab\nIsi": "# Bab Isi",
    "### Bab\nIsi": "Bab Isi",
    "a\n## B\n### C\n#### D\nz": "a B # C D z",
    "a\n## B": "a ## B",
    "a\n##\n## B\nz": "a ## B z",
    "a\n## \n B": "a B",
    "a **b** c": "a c",
    "a $x$ b $$y$$ c": "a b y c",
    "harga $5 dan $7 saja": "harga 7 saja",
    "a [1] b (c (d) e) f": "a b e) f",
    "a (b\nc) d": "a (b c) d",
    "a (b\rc) d": "a d",
    "a ![alt](u.png) b": "a ! b",
    "lihat Gambar 2. Peta kota\nlanjut": "lihat lanjut",
    "a\n| x | y |\n|---|---|\n| 1 | 2 |\nb": "a b",
    "p |x| q": "p q",
    "a\nKeywords: x,\ny\n\nb": "a b",
    "a\nKeywords: x": "a Keywords: x",
    "\xa0a\N{EM SPACE}\x1fb\n": "a b",
    "": "",
    None: None,
}

# Maps each input to its expected cleaned text before and after brace removal.
MMD_CASES = {
    "\\TITLE{Judul\nPanjang}\nIsi": ("Judul Panjang Isi", "Judul Panjang Isi"),
    "\\author{A\nB}\nIsi": ("Isi", "Isi"),
    "\\author{A ${ }^{1}$ B}\nIsi": ("^{1}$ B} Isi", "^$ B} Isi"),
    "\\begin{abstract}\nRingkas.\n\\end{abstract}\nIsi": ("ABSTRAK: Ringkas. Isi",) * 2,
    "a\nKEYWORDS: x, y": ("a", "a"),
    "a\nKata Kunci: x\n\nb": ("a b", "a b"),
    "a\nKeywords:\n\nb\n\nc": ("a c", "a c"),
    "a\\footnotetext{x\ny} b": ("a b", "a b"),
    "a \\textbf{b} c": ("a  c", "a  c"),
    "\\section*{Bab}\nIsi": ("{Bab} Isi", " Isi"),
    "**b** dan C# x": ("b dan Cx", "b dan Cx"),
    "a\n```\nkode\n```\nb": ("a b", "a b"),
    "a {b {c} d} e": ("a {b {c} d} e", "a {b  d} e"),
    "a \\(x\\) b": ("a \\(x\\) b", "a \\(x\\) b"),
    " a \r\n\xa0\n\tb  c \n": ("a b  c", "a b  c"),
    None: (None, None),
}


def test_markdown_rules(spark):
    cleaned = evaluate_column_function(
        spark, markup.clean_markdown, list(MARKDOWN_CASES)
    )
    assert dict(zip(MARKDOWN_CASES, cleaned)) == MARKDOWN_CASES


def test_mmd_rules_and_brace_removal(spark):
    cleaned = evaluate_column_function(spark, markup.clean_mmd, list(MMD_CASES))
    braces_removed = evaluate_column_function(spark, markup.remove_braces, cleaned)
    assert dict(zip(MMD_CASES, zip(cleaned, braces_removed))) == MMD_CASES


def test_label_parameters_are_treated_as_literals(spark):
    def clean(text):
        rules = (
            *markup.mmd_rules("US$ 1", "Mots-clés (fr)"),
            *markup.markdown_rules("Fig."),
        )
        return markup.apply_rules(text, rules)

    texts = [
        "\\begin{abstract}a\\end{abstract} MOTS-CLÉS (FR): b",
        "Figs 1. a Fig. 2. b",
    ]
    assert evaluate_column_function(spark, clean, texts) == ["US$ 1: a", "Figs 1. a"]


def test_whitespace_constant_and_regex_class_match_isspace(spark):
    all_chars = "".join(map(chr, range(1, 0x3100)))
    assert "".join(filter(str.isspace, all_chars)) == WHITESPACE
    matched = evaluate_column_function(
        spark, lambda text: regexp_replace(text, f"[^{SPACE}]", ""), [all_chars]
    )
    assert matched == [WHITESPACE]


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory):
    rng = random.Random(1)

    def make_bodies(tokens):
        return [
            generate_text(rng, rng.sample(tokens, rng.choice([4, 8, 30])))
            for _ in range(20_000)
        ]

    tables = {
        "markdown_files": [
            (str(i), START_TIME, 200, body)
            for i, body in enumerate(make_bodies(MARKDOWN_TOKENS))
        ],
        "mmd_files": [
            (str(i), START_TIME, body) for i, body in enumerate(make_bodies(MMD_TOKENS))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("scrambled"), tables)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cleaning.clean_markdown, cleaning_sql.CLEAN_MARKDOWN),
        (cleaning.clean_mmd, cleaning_sql.CLEAN_MMD),
        (cleaning.markdown_rule_impact, cleaning_sql.MARKDOWN_RULE_IMPACT),
        (cleaning.mmd_rule_impact, cleaning_sql.MMD_RULE_IMPACT),
    ],
    ids=["markdown", "mmd", "markdown_by_rule", "mmd_by_rule"],
)
def test_optimized_patterns_match_reference_sql(spark, scrambled_dir, query, sql):
    expected = run_sql(sql, scrambled_dir)
    assert_same_table(query(spark, scrambled_dir).toArrow(), expected)
    if "documents_changed" in expected.column_names:
        assert min(expected["documents_changed"].to_pylist()) > 0


def test_remove_nested_braces_matches_repeated_regex_passes(spark):
    def remove_braces_iteratively(text):
        passes = 0
        while (stripped := re.sub(r"\{[^{}]*\}", "", text)) != text:
            text, passes = stripped, passes + 1
        return {"text": text, "passes": passes}

    rng = random.Random(2)
    texts = [generate_text(rng, list("{{}}aé")) for _ in range(2_000)] + [
        "a" + "{b" * 300 + "}" * 299
    ]
    assert evaluate_column_function(spark, markup.remove_nested_braces, texts) == list(
        map(remove_braces_iteratively, texts)
    )


def test_pathological_documents_finish_quickly_without_stack_overflow(spark):
    size = 300_000
    markdown_cases = {
        "a\n" + "| 1 | 2 |\n" * 50_000 + "b": "a b",
        "[(" * size: "[(" * size,
        "Keywords:" * 50_000: "Keywords:" * 50_000,
        "#" + " " * size + "x" * size: "# " + "x" * size,
    }
    mmd_cases = {
        "a" + " " * size + "b": "a" + " " * size + "b",
        "#" * size: "#" * size,
        "\\cmd" + "{a}" * size: "",
        "\\title{\n" * 50_000: " ".join("{" * 50_000),
        "\\begin{abstract}" * 50_000 + "a": "a",
        "\\cmd{" * 50_000: "{" * 50_000,
        "\\author{\\footnotetext{" * 50_000: "{" * 100_000,
    }
    started_at = time.monotonic()
    assert evaluate_column_function(
        spark, markup.clean_markdown, list(markdown_cases)
    ) == list(markdown_cases.values())
    assert evaluate_column_function(spark, markup.clean_mmd, list(mmd_cases)) == list(
        mmd_cases.values()
    )
    braces_removed = evaluate_column_function(
        spark, markup.remove_nested_braces, ["word {x{y}} " * 100_000]
    )
    assert braces_removed == [{"text": "word  " * 100_000, "passes": 2}]
    assert evaluate_column_function(
        spark, unwrap_output_tag, ["<output>" * 50_000]
    ) == ["<output>" * 50_000]
    assert time.monotonic() - started_at < 30
