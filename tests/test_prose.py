"""Tests for English filtering, prose extraction, header/footer removal and the final corpus, on synthetic text."""

import pytest

from prosemill.functions import prose
from prosemill.plans.final_corpus import build_corpus
from prosemill.sources.csv_files import read_csv
from tests.support import (
    ENGLISH_TEXT,
    INDONESIAN_TEXT,
    make_timestamp,
    evaluate_column_function,
    make_df,
    collect_rows,
)


def test_drops_only_clearly_english_paragraphs(spark):
    cases = {
        "": (0, 0, ""),
        f"{ENGLISH_TEXT}\r\n\xa0\x1c\r{INDONESIAN_TEXT}\n  lagi \n\n\n{ENGLISH_TEXT.upper()}\n": (
            3,
            2,
            f"{INDONESIAN_TEXT}\n  lagi ",
        ),
        "the of yang dan\n\nthe\n\nthe\nof": (3, 1, "the of yang dan\n\nthe"),
        "yang " + "x " * 10_000 + "the of": (1, 1, ""),
        " \n" * 200_000 + "a\n" * 200_000: (1, 0, "\n".join("a" * 200_000)),
    }
    results = evaluate_column_function(spark, prose.drop_english, list(cases))
    assert [tuple(result.values()) for result in results] == list(cases.values())
    filtered = [text for _, _, text in cases.values()]
    assert (
        evaluate_column_function(
            spark, lambda text: prose.drop_english(text)["kept_markdown"], filtered
        )
        == filtered
    )


def test_continuous_text_keeps_only_paragraphs_with_a_sentence(spark):
    cases = {
        "\ufeff---\na: b.\n---\n# Judul.\r\nA Budi\r\rIsi ini.\n 12\xa0\nlagi": "Isi ini. lagi",
        "Awal $$x.\n\ny$$ akhir? Sisa $$ ada": "Awal akhir? Sisa ada",
        "a<br>b_c {d} \\e 5° + \ue000f !": "a b c d e 5 f !",
        "Tahun 2020.\n\n12 buah. (Budi, 2001)": "12 buah.",
        "  ## Tanpa akhir baris.": "",
    }
    assert evaluate_column_function(spark, prose.continuous_text, list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        ([], (0, 0, "")),
        (["H\na\n1", " 2 \nH\nb\nH\n7\nc", "3", "h\nd"], (3, 2, "a b H 7 c h d")),
        (["1\n2\nx\n3", "2\ny"], (3, 0, "2 x y")),
        (["H", "H\nH", "a", "b", "\n"], (0, 3, "a b")),
        (["H", "H", "a", "b", "c"], (0, 0, "H H a b c")),
        (["H\na\nH"], (0, 0, "H a H")),
    ],
)
def test_removes_page_numbers_then_headers_and_footers_repeated_on_half_the_pages(
    spark, pages, expected
):
    df = spark.createDataFrame([(pages,)], "pages array<string>")
    assert df.select(prose.remove_headers_and_footers(df.pages)).first()[0] == expected


def test_build_corpus_covers_all_relevant_documents_and_overwrites_on_rerun(
    spark, output
):
    verdicts = [
        ("file:/a%20b", True),
        ("/empty", True),
        ("/failed", True),
        ("/missing", True),
    ]
    verdicts += [("/dropped", True), ("/dropped", False), (None, True)]
    ocr_results = [
        ("/a b", "Lama."),
        ("/a b", f"# T\n\n{ENGLISH_TEXT}\n\n{INDONESIAN_TEXT}"),
        ("/a b", "Error"),
    ]
    ocr_results += [
        ("/empty", ENGLISH_TEXT),
        ("/failed", None),
        ("/dropped", INDONESIAN_TEXT),
    ]
    filter_rows = [
        (n, 1 + n // 2, make_timestamp(), path, 3, relevant, "")
        for n, (path, relevant) in enumerate(verdicts)
    ]
    text_rows = [
        (n, 9, make_timestamp(), path, 3, body, "stale")
        for n, (path, body) in enumerate(ocr_results)
    ]
    manifests = make_df(spark, text_rows, "text_manifest"), make_df(
        spark, filter_rows, "filter_manifest"
    )

    for _ in range(2):
        result = build_corpus(spark, *manifests, output)
    assert collect_rows(result.rows) == [
        ("/a b", 1, "exported", 1, INDONESIAN_TEXT),
        ("/empty", 1, "empty", 1, ""),
        ("/failed", 2, "failed", None, None),
        ("/missing", 2, "missing", None, None),
    ]
    assert collect_rows(read_csv(spark, f"{output}/training.csv")) == [
        ("/a b", INDONESIAN_TEXT, 1)
    ]
    assert len(collect_rows(read_csv(spark, f"{output}/set_aside.csv"))) == 3
    subset_counts = collect_rows(read_csv(spark, f"{output}/subset_counts.csv"))
    assert subset_counts == [tuple("11100"), tuple("20011")]
