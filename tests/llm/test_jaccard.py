import re
from itertools import combinations
from random import Random

import pytest

from fleetcast.llm import jaccard, queries
from fleetcast.llm.components import connected_components
from tests.helpers import make_df
from tests.llm.corpus import (
    make_documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def build_sets_and_edges(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        shingle_sets[doc_id] = {
            " ".join(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if 0 < 4 * max(len(x), len(y)) <= 5 * min(len(x), len(y))
        and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    return shingle_sets, edges


def brute_force_clusters(texts):
    shingle_sets, edges = build_sets_and_edges(texts)
    component_ids = find_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicate_texts():
    """Generate short and long near-duplicates, many of them close to the similarity threshold.

    Each variant is a random edit of either its original text or the previous variant.
    """
    rng, texts = Random(1), []
    for seed, (num_words, num_variants) in enumerate(
        [(9, 6), (14, 12), (30, 5), (60, 40), (120, 400), (400, 7), (400, 30)]
    ):
        variants = [prose(seed, num_words).split()]
        for _ in range(num_variants):
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randint(0, 1 + num_words // 40)):
                position = rng.choice([0, len(words), rng.randrange(len(words))])
                words[position : position + rng.randint(0, 1)] = rng.choices(
                    "xyz", k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_sample_documents_match_brute_force(spark, corpus_dir, texts):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, corpus_dir)
    ) == brute_force_clusters(texts)


@pytest.mark.parametrize("boundary", [0, 55, 10_000])
def test_components_match_brute_force_for_any_size_boundary(spark, boundary):
    texts = make_near_duplicate_texts()
    result_df = jaccard.jaccard_components(
        make_documents(spark, texts), boundary=boundary
    )
    assert collect_sorted_rows(result_df) == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_similarity_join_finds_all_edges_between_distinct_sets(spark):
    shingle_sets, expected = build_sets_and_edges(
        dict(enumerate(make_near_duplicate_texts()))
    )
    canonical_ids = {
        doc_id: min(
            other
            for other in shingle_sets
            if shingle_sets[other] == shingle_sets[doc_id]
        )
        for doc_id in shingle_sets
    }
    edges_df, duplicates_df = jaccard.jaccard_similarity_join(
        make_documents(spark, make_near_duplicate_texts())
    )
    assert sorted(edges_df.collect()) == sorted(
        (b, a) for a, b in expected if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )
    assert collect_sorted_rows(duplicates_df) == [
        (doc_id, min_id) for doc_id, min_id in canonical_ids.items() if min_id < doc_id
    ]


def test_size_boundary_includes_small_sets_with_long_posting_lists_and_excludes_large_sets(
    spark,
):
    schema = "size long, entries array<struct<place: int, length: long, early: long, probe: boolean>>"
    rows = [
        (size, [(position, 900, 900, True) for position in range(size // 5 + 2)])
        for size in (10, 40, 2000)
    ]
    assert jaccard.choose_size_boundary(make_df(spark, schema, rows), 80) == 40


def test_templated_pages_cluster_only_via_template_document(spark):
    template = prose(0, 104)
    other_template = prose(1, 104)
    pages = [
        f"{(template, other_template)[i % 2]} {prose(i + 2, 18)}" for i in range(20_000)
    ]
    result_df = jaccard.jaccard_components(make_documents(spark, [*pages, template]))
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (i, i % 2 * i) for i in range(20_001)
    ]


def test_handles_edge_case_rows(spark):
    eight_words = prose(1, 8)
    long_text = prose(2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two WORDS"),
        (4, "Two WORDS"),
        (5, "two\twords "),
        (None, "two words"),
    ]
    rows += [
        (6, eight_words),
        (7, eight_words + " exactly"),
        (8, "É b"),
        (9, "é b"),
        (10, long_text),
        (11, "x " + long_text),
    ]
    rows += [(12, "É b"), (12, eight_words)]
    assert collect_sorted_rows(
        jaccard.jaccard_components(
            with_conflicting_columns(make_documents(spark, rows))
        )
    ) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (4, 1, 4),
            (5, 1, 4),
            (6, 4, 6),
            (7, 5, 6),
            (8, 1, 6),
            (9, 1, 9),
        ],
        *[(10, 99_996, 10), (11, 99_997, 10), (12, 1, 6), (12, 4, 6), (None, 1, None)],
    ]


def test_connected_components_span_multiple_partitions(spark):
    nodes = Random(2).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[100], node) for node in nodes[101:300]),
        (nodes[350], nodes[351]),
    ]
    expected = sorted(
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    )
    assert (
        collect_sorted_rows(
            connected_components(
                make_df(spark, "a long, b long", edges), edges_per_task=100
            )
        )
        == expected
    )
