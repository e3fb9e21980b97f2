import posixpath
import random
from urllib.parse import unquote

from pyspark.sql.functions import array

from prosemill.functions import paths
from tests.awkward_corpus import generate_text
from tests.support import evaluate_column_function


def test_percent_decode_matches_urllib_unquote(spark):
    escapes = "20 25 2b 2F 00 7f 80 9F a0 BF C0 C3 E0 E2 ED ed F0 F4 F5 FF 90".split()
    tokens = (
        [f"%{digits}" for digits in escapes] + list("%%+-aF2é📄\n") + ["%-1", "%٣٣"]
    )
    rng = random.Random(3)
    texts = [generate_text(rng, tokens, 8) for _ in range(20_000)]
    assert evaluate_column_function(spark, paths.percent_decode, texts) == list(
        map(unquote, texts)
    )


def test_only_upload_path_requires_file_prefix_for_decoding(spark):
    cases = {
        "file:/a/b%20c+d": ["/a/b c+d", "/a/b c+d"],
        "/a/%2520": ["/a/%20", "/a/%2520"],
        "file:file:100%": ["file:100%", "file:100%"],
        "FILE:/%41": ["FILE:/A", "FILE:/%41"],
        None: [None, None],
    }

    def apply_normalizers(path):
        return array(
            paths.normalize_manifest_path(path), paths.normalize_upload_path(path)
        )

    assert evaluate_column_function(spark, apply_normalizers, list(cases)) == list(
        cases.values()
    )


def test_stem_and_extension_match_posixpath_splitext(spark):
    rng = random.Random(4)
    names = [generate_text(rng, list("...a_é📄\n "), 6) for _ in range(3_000)]
    parts = evaluate_column_function(
        spark, lambda name: array(paths.stem(name), paths.extension(name)), names
    )
    assert parts == [list(posixpath.splitext(name)) for name in names]


def test_pdf_name_filters(spark):
    cases = {
        "/a/.pdf": [True, True],
        "b.PdF": [True, False],
        "b.pdf\n": [False, False],
        "a.pdf/b": [False, False],
        "pdf": [False, False],
    }

    def apply_filters(path):
        return array(paths.is_pdf(path), paths.is_pdf(path, any_case=False))

    assert evaluate_column_function(spark, apply_filters, list(cases)) == list(
        cases.values()
    )
