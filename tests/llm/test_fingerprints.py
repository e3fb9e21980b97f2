import random
import sys
from itertools import combinations

import numpy as np
from pyspark.sql.functions import avg, col, count_if

from prosemill.llm.edit_embedding import (
    CLASSES,
    PERIOD,
    edit_distance,
    edit_distances,
    splitmix64,
)
from prosemill.llm.fingerprints import (
    DEFAULT_EMBEDDING,
    compare,
    fingerprint,
    fingerprint_similarity,
    cluster_by_edit_distance,
)
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_prose,
    find_connected_components,
)
from tests.support import make_df, collect_rows


def add_typos(rng, text, num_typos):
    for _ in range(num_typos):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "é" + text[pos]]) + text[pos + 1 :]
    return text


def generate_near_duplicates(rng):
    """Yield synthetic text pairs that differ by scattered edits of up to 5% of their length."""
    for size in (200, 5_000, 12_000):
        for percent in (1, 2, 3, 4, 5) * 2:
            text = generate_prose(rng, size // 4)[:size]
            yield text, add_typos(rng, text, size * percent // 100)
        text = generate_prose(rng, size // 4)[:size]
        yield text, "".join(
            "x" if pos % 20 == 9 else char for pos, char in enumerate(text)
        )
        text = (generate_prose(rng, 3) * size)[:size]
        yield text, add_typos(rng, text, size // 20)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_fingerprints_match_reference_random_walk():
    rng = random.Random(20)
    random_bits = DEFAULT_EMBEDDING.coins()
    texts = [
        generate_prose(rng, 300, "abé漢📄")[:size]
        for size in (1, 2, 63, 64, 65, 128, 700, 1_500)
    ]
    for text, actual in zip(texts, DEFAULT_EMBEDDING.fingerprints(texts), strict=True):
        expected = []
        for walk in range(DEFAULT_EMBEDDING.walks):
            embedding, pos = [], 0
            while pos < len(text):
                code_point = ord(text[pos])
                pos += int(
                    random_bits[
                        walk,
                        len(embedding) % PERIOD,
                        (code_point ^ code_point >> 8) % CLASSES,
                    ]
                )
                embedding.append(code_point)
            (positions,) = DEFAULT_EMBEDDING.places(walk, np.array([len(embedding)]))
            expected += list(
                splitmix64(positions << 21 | np.array(embedding)[positions])
                >> np.uint64(56)
            )
        assert list(actual) == expected


def test_sampled_positions_cover_embeddings_of_any_length():
    lengths = np.array([100, 10**4, 10**9])
    for positions, length in zip(
        DEFAULT_EMBEDDING.places(0, lengths), lengths, strict=True
    ):
        assert set(4 * positions // length) == {0, 1, 2, 3}


def test_bounded_edit_distance_matches_reference():
    rng = random.Random(21)
    for _ in range(500):
        left, right = (
            "".join(rng.choices("aab📄", k=rng.randint(0, 25))) for _ in range(2)
        )
        distance = reference_edit_distance(left, right)
        limit = rng.randint(0, 20)
        assert edit_distance(left, right, limit) == (
            distance if distance <= limit else None
        )


def test_bounded_edit_distance_is_exact_at_limit():
    rng = random.Random(26)
    for _ in range(60):
        text = generate_prose(rng, 25)
        pair = [
            text,
            add_typos(rng, text[rng.randrange(9) :] + "z" * rng.randrange(9), 6),
        ]
        distance = reference_edit_distance(*pair)
        for left, right in (pair, pair[::-1]):
            assert edit_distance(left, right, distance) == distance
            assert edit_distance(left, right, distance - 1) is None


def test_batched_edit_distances_match_reference():
    rng, pairs = random.Random(27), []
    for alphabet in (
        "ab",
        "aaaaaaab",
        " \0a📄",
        "".join(map(chr, range(0x4E00, 0x5000))),
    ):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(40)
        ]
        pairs += [(*rng.choices(texts, k=2), rng.randint(0, 25)) for _ in range(150)]
        distances = [
            (reference_edit_distance(left, right), limit)
            for left, right, limit in pairs
        ]
        assert edit_distances(pairs) == [
            distance if distance <= limit else None for distance, limit in distances
        ]


def test_batched_edit_distances_are_exact_at_limit_for_long_texts():
    # The text and its edits are synthetic. Each "#" costs exactly one edit.
    text = generate_prose(random.Random(28), 4_000)[:12_000]
    edited = "".join("#" if pos % 20 == 9 else char for pos, char in enumerate(text))
    pairs = [(text, edited, 600), (edited, text, 599), (text, text, 600)]
    assert edit_distances(pairs) == [600, None, 0]


def test_edit_distances_are_vectorized_across_pairs():
    # The text and its typos are synthetic.
    rng, events = random.Random(29), []
    text = generate_prose(rng, 600)[:2_000]
    variants = [add_typos(rng, text, 50) for _ in range(20)]
    pairs = [(*pair, 100) for pair in combinations(variants, 2)]
    original_profiler = sys.getprofile()
    sys.setprofile(lambda _frame, event, _arg: events.append(event))
    try:
        distances = edit_distances(pairs)
    finally:
        sys.setprofile(original_profiler)
    assert min(distances) > 80
    assert events.count("c_call") < sum(distances)


def test_similarity_decreases_with_edits_and_only_close_pairs_are_near_duplicates(
    spark,
):
    rng, rows = random.Random(22), []
    for _ in range(40):
        text = generate_prose(rng, 300)
        half_overlap = text[:800] + generate_prose(rng, 150)
        variants = [
            text,
            add_typos(rng, text, 2),
            half_overlap,
            generate_prose(rng, 300),
        ]
        rows += [(kind, text, variant) for kind, variant in enumerate(variants)]
    pairs_df = make_df(spark, rows, "kind int, a string, b string").withColumn(
        "c", compare("a", "b")
    )
    similarity = fingerprint_similarity(col("c.one"), col("c.other"))
    stats_df = pairs_df.groupBy("kind").agg(
        avg(similarity).alias("likeness"), count_if("c.is_near_copy")
    )
    _, (identical, typos, half_overlap, unrelated), duplicate_counts = zip(
        *collect_rows(stats_df), strict=True
    )
    assert (
        identical == 1
        and typos > 0.85
        and 0.4 < half_overlap < 0.6
        and unrelated < 0.12
    )
    assert duplicate_counts == (40, 40, 0, 0)


def test_clusters_match_brute_force(spark):
    rng = random.Random(23)
    originals = [generate_prose(rng, rng.randint(30, 120)) for _ in range(15)]
    texts = originals + [add_typos(rng, text, rng.randint(0, 2)) for text in originals]
    texts += [add_typos(rng, originals[0], 1) for _ in range(20)]
    texts += [originals[1][:-40] + generate_prose(rng, 9, "xyz")[:40] for _ in range(8)]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if edit_distance(a, b, max(len(a), len(b)) * 2 // 100) is not None
    ]
    clusters_df = cluster_by_edit_distance(
        make_documents(spark, texts), max_edit_percent=2, block_texts=4
    )
    assert dict(collect_rows(clusters_df)) == find_connected_components(
        range(len(texts)), edges
    )


def test_clusters_near_duplicates_with_scattered_edits_at_every_length(spark):
    texts = [
        text for pair in generate_near_duplicates(random.Random(24)) for text in pair
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if edit_distance(a, b, max(len(a), len(b)) * 5 // 100) is not None
    ]
    assert len(edges) == len(texts) // 2
    clusters_df = cluster_by_edit_distance(make_documents(spark, texts))
    assert dict(collect_rows(clusters_df)) == find_connected_components(
        range(len(texts)), edges
    )


def test_compare_flags_near_duplicates_by_edit_distance_only(spark):
    rows = [(*pair, True) for pair in generate_near_duplicates(random.Random(25))]
    rows += [
        ("a" * 100, "a" * 94 + "b" * 6, False),
        (None, "", True),
        ("a", None, False),
    ]
    pairs_df = make_df(spark, rows, "a string, b string, expected boolean")
    results = collect_rows(
        pairs_df.select("expected", compare("a", "b")["is_near_copy"].alias("found"))
    )
    assert all(expected == actual for expected, actual in results)


def test_edge_case_rows_get_fingerprints_and_clusters(spark):
    docs = make_edge_case_documents(spark)
    fingerprints = [
        value for _, value in collect_rows(docs.select("doc_id", fingerprint("text")))
    ]
    assert (
        fingerprints[0] == fingerprints[1] == bytes(DEFAULT_EMBEDDING.size)
        and fingerprints[3] == fingerprints[4]
    )
    assert len(set(fingerprints)) == 6
    components = [
        component for _, component in collect_rows(cluster_by_edit_distance(docs))
    ]
    assert components == [1, 1, 3, 4, 4, 5, 6, None]
    assert cluster_by_edit_distance(docs.limit(0)).count() == 0
