import posixpath
import random
from itertools import count

import pytest

from prosemill.operators.naming import assign_unique_names, trace_rename_lineage
from tests.support import make_file_df, make_df, collect_rows


def reference_unique_names(incoming, existing):
    """Yield (path, unique name) pairs by applying the naming rule to each file sequentially."""
    used_names = {posixpath.basename(path) for path in existing}
    incoming_names = {posixpath.basename(path) for path in incoming}
    for path in sorted(incoming):
        name = posixpath.basename(path)
        if name in used_names:
            stem, extension = posixpath.splitext(name)
            candidates = (f"{stem}_{suffix}{extension}" for suffix in count(1))
            name = next(
                c for c in candidates if c not in used_names and c not in incoming_names
            )
        used_names.add(name)
        yield path, name


def assign_names(spark, incoming, existing, **options):
    listing_dfs = (
        make_df(spark, list(zip(paths)), "path string")
        for paths in (incoming, existing)
    )
    return collect_rows(
        assign_unique_names(*listing_dfs, **options), "path", "dest_name"
    )


def test_renamed_duplicates_do_not_collide_with_incoming_names(spark):
    assignments = assign_names(
        spark, ["1/a.pdf", "2/a.pdf", "3/a.pdf", "4/a_1.pdf"], []
    )
    assert [name for _, name in assignments] == [
        "a.pdf",
        "a_2.pdf",
        "a_3.pdf",
        "a_1.pdf",
    ]


@pytest.mark.parametrize("block_size", [1, 7, 16_384])
def test_unique_names_match_sequential_reference(spark, block_size):
    rng = random.Random(block_size)

    def make_name():
        stem = rng.choice(["hot"] * 20 + ["", ".", "a.b", *"cdefghijkl"])
        edge_case_suffixes = ["_0", "_01", "_1_1", f"_{2**63 - 1}", f"_{2**70}"]
        numeric_suffixes = [f"_{rng.randint(1, 12)}", f"_{rng.randint(1, 900)}"]
        suffix = rng.choice([""] * 15 + numeric_suffixes * 8 + edge_case_suffixes)
        return stem + suffix + rng.choice([".pdf"] * 8 + [".PDF", ""])

    incoming = [f"in/{i}/{make_name()}" for i in range(2_000)]
    existing = [f"out/{make_name()}" for _ in range(600)]
    assignments = assign_names(spark, incoming, existing, block_size=block_size)
    assert assignments == list(reference_unique_names(incoming, existing))


def test_rename_lineage_stops_at_missing_parent(spark):
    chain_files = {"d/a" + "_1" * hops + ".pdf": b"x" for hops in range(40)}
    other_files = {
        "d/a_2.pdf": b"y",
        "d/a_3_1.pdf": b"x",
        "d/a_3_1_1.pdf": None,
        "d/a_01.pdf": b"x",
        "e/a_1.pdf": b"x",
    }
    lineage = {
        row[0]: row[1:]
        for row in collect_rows(
            trace_rename_lineage(make_file_df(spark, chain_files | other_files))
        )
    }
    assert lineage == {
        **{path: ("d/a.pdf", hops, True) for hops, path in enumerate(chain_files)},
        "d/a_2.pdf": ("d/a.pdf", 1, False),
        "d/a_3_1.pdf": ("d/a_3_1.pdf", 0, True),
        "d/a_3_1_1.pdf": ("d/a_3_1.pdf", 1, None),
        "d/a_01.pdf": ("d/a_01.pdf", 0, True),
        "e/a_1.pdf": ("e/a_1.pdf", 0, True),
    }
