import os
import random
import re
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from prosemill.llm import jaccard_join
from prosemill.llm.jaccard_join import (
    deduplicate_by_cluster,
    find_similar_pairs,
    cluster_by_jaccard,
)
from prosemill.llm.shingles import JaccardRule, build_prefix_index
from tests.llm.support import (
    make_documents,
    compute_max_partition_share,
    make_edge_case_documents,
    generate_prose,
    find_connected_components,
    split_words,
)
from tests.support import collect_rows


def shingle_set(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def links_of(shingle_sets, threshold_percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    overlaps = ((i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a and b)
    return [
        (i, j, intersection / union)
        for i, j, intersection, union in overlaps
        if 100 * intersection >= threshold_percent * union
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = rng.choices("xyz", k=rng.randint(0, 1))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with many pairs close to the similarity threshold.

    It includes star-shaped clusters, a chain, exact duplicates and a shared passage.
    """
    rng = random.Random(17)
    passage = generate_prose(rng, 25)
    originals = [
        f"{generate_prose(rng, rng.randint(1, 90))} {passage * (n % 2)}"
        for n in range(40)
    ]
    corpus = originals + [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(150)
    ]
    hot_text = generate_prose(rng, 70)
    chain_words = generate_prose(rng, 300).split()
    corpus += [apply_random_edits(rng, hot_text, rng.randint(1, 3)) for _ in range(150)]
    corpus += [" ".join(chain_words[start : start + 60]) for start in range(0, 240, 5)]
    corpus += [
        None,
        "",
        " ",
        "a b",
        "A\tb\n",
        "a\xa0b",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    corpus += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "0 1 2 3 4 5 6"]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("rule", "block"), [(JaccardRule(80, 5), 3), (JaccardRule(50, 2), 1_000)]
)
def test_clusters_match_brute_force(spark, texts, rule, block):
    shingle_sets = [shingle_set(text, rule.width) for text in texts]
    edges = [edge[:2] for edge in links_of(shingle_sets, rule.percent)]
    components = find_connected_components(range(len(shingle_sets)), edges)
    clusters_df = cluster_by_jaccard(
        make_documents(spark, texts), rule, block_sets=block
    )
    assert collect_rows(clusters_df) == [
        (n, len(shingles), components[n]) for n, shingles in enumerate(shingle_sets)
    ]


def test_each_task_uses_one_python_worker(spark, monkeypatch):
    original = generate_prose(random.Random(19), 100)
    docs = make_documents(spark, [original, f"{original} more", "other words"])
    task_workers = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    map_in_arrow = type(docs).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        def record_worker(batches):
            task_workers.add([(TaskContext.get().taskAttemptId(), os.getpid())])
            return func(batches)

        return map_in_arrow(df, record_worker, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    assert collect_rows(cluster_by_jaccard(docs), "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    task_ids = [task_id for task_id, _ in set(task_workers.value)]
    assert task_ids and len(task_ids) == len(set(task_ids))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    shingle_sets = [shingle_set(text, 5) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    pairs_df, membership_df = find_similar_pairs(
        make_documents(spark, texts), block_sets=8
    )
    assert collect_rows(membership_df) == list(enumerate(canonical_ids))
    expected = [
        edge for edge in links_of(shingle_sets, 80) if {*edge[:2]} <= {*canonical_ids}
    ]
    assert collect_rows(pairs_df) == expected and 0.8 in [
        similarity for _, _, similarity in expected
    ]


def test_documents_differing_outside_prefix_share_a_group(spark):
    original = generate_prose(random.Random(18), 100)
    docs = make_documents(
        spark, [*(f"{original} end{n}" for n in range(30)), "like no other text"]
    )
    index_df = build_prefix_index(docs, JaccardRule()).filter("digest IS NOT NULL")
    assert collect_rows(
        index_df.selectExpr("count(DISTINCT digest)", "count(DISTINCT `group`)")
    ) == [(30, 1)]


def test_large_near_duplicate_cluster_needs_few_verifications_per_document(
    spark, monkeypatch
):
    verification_count = spark.sparkContext.accumulator(0)
    original_match = jaccard_join._match

    def spy_match(rule, shingle_sets, should_verify):
        def count_verification(i, j):
            verification_count.add(int(should_verify(i, j)))
            return should_verify(i, j)

        return original_match(rule, shingle_sets, count_verification)

    monkeypatch.setattr(jaccard_join, "_match", spy_match)
    rng = random.Random(19)
    original = generate_prose(rng, 300)
    docs = make_documents(
        spark, [apply_random_edits(rng, original, 3) for _ in range(1_500)]
    )
    assert set(collect_rows(cluster_by_jaccard(docs), "component_id")) == {(0,)}
    assert 1_000 < verification_count.value < 15 * 1_500


def test_large_exact_duplicate_group_is_spread_across_partitions(spark):
    docs = make_documents(spark, [generate_prose(random.Random(20), 30)] * 3_000)
    clusters_df = cluster_by_jaccard(docs)
    assert compute_max_partition_share(clusters_df) < 0.7
    assert collect_rows(deduplicate_by_cluster(docs, clusters_df), "doc_id") == [(0,)]


def test_edge_case_rows_form_singleton_clusters_and_duplicate_row_is_removed(spark):
    docs = make_edge_case_documents(spark)
    clusters_df = cluster_by_jaccard(docs)
    shingle_counts = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (5, 50_021),
        (6, 1),
        (None, 1),
    ]
    assert collect_rows(clusters_df) == [
        (doc_id, count, doc_id) for doc_id, count in shingle_counts
    ]
    deduplicated_df = deduplicate_by_cluster(docs, clusters_df)
    assert deduplicated_df.columns == docs.columns
    assert collect_rows(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
        (None,),
    ]
    assert cluster_by_jaccard(docs.limit(0)).count() == 0
