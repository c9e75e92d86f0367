"""Test near-duplicate detection against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from stallbook.llm.crowds import find_missing_edges
from stallbook.llm.lsh_forest import LshForest
from stallbook.llm.near_dedup import (
    drop_near_duplicates,
    label_components,
    find_near_duplicates,
)
from stallbook.operators.frames import create_literal_df
from stallbook.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    generate_text,
    rank,
)
from tests.support.compare import LARGE_DATA_SETTINGS, to_multiset


def brute_force_dedup(rows):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in tokenized
    ]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        canonical_id = min((rows[member][0] for member in group), key=rank)
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def assert_matches_brute_force(spark, rows, forest=LshForest()):
    actual_df = find_near_duplicates(create_documents_df(spark, rows), forest=forest)
    assert to_multiset(actual_df.drop("text_key")) == to_multiset(
        brute_force_dedup(rows)
    )


def test_handles_edge_case_rows_and_similarity_threshold_boundary(spark):
    def generate_numbered_words(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_numbered_words("a", 104)),
        (21, generate_numbered_words("A", 79)),
        (22, generate_numbered_words("b", 104)),
        (23, generate_numbered_words("b", 78)),
        (24, "ONE"),
        (25, "one two"),
        (26, replace_random_words(generate_text(4, 120_000), 1, 100)),
    ]
    assert_matches_brute_force(spark, rows)


def test_handles_dense_clusters_chains_and_boilerplate_across_partitions(spark):
    rng = random.Random(2)
    base_text = generate_text(10, 150)
    boilerplate = generate_text(11, 60)
    texts = [
        base_text,
        *(replace_random_words(base_text, n, rng.randint(1, 6)) for n in range(400)),
    ]
    texts += [
        f"{boilerplate} {generate_text(1000 + n, rng.randint(3, 60))}"
        for n in range(400)
    ]
    texts.append(generate_text(12, 100))
    for n in range(40):
        texts.append(replace_random_words(texts[-1], n, 2))
    rng.shuffle(texts)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_brute_force(spark, list(enumerate(texts)))


def test_finds_sparse_edges_in_cluster_without_hub_document(spark):
    base_text = generate_text(13, 100)
    rows = [(n, replace_random_words(base_text, n, 3)) for n in range(300)]
    assert_matches_brute_force(spark, rows, LshForest(region_size=2, neighbours=0))


@pytest.mark.parametrize("part_shingles", [40, 100_000])
def test_exact_search_connects_only_components_with_similar_pairs(spark, part_shingles):
    rng = random.Random(4)
    shingle_sets = [
        set(rng.sample(range(-10, 10), rng.randint(6, 16))) for _ in range(120)
    ]
    shingle_sets += [
        set(range(100, 200)),
        set(range(100, 175)),
        set(range(126, 200)),
        {500},
    ]
    components = [node % 3 if node < 60 else node for node in range(len(shingle_sets))]
    nodes_df = spark.createDataFrame(
        [
            (n, components[n], len(s), np.array(sorted(s)).tobytes())
            for n, s in enumerate(shingle_sets)
        ],
        "node long, component long, size long, shingles binary",
    )
    valid_edges = {
        frozenset((a, b))
        for a, b in combinations(range(len(shingle_sets)), 2)
        if components[a] != components[b]
        if 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    }

    def to_component_pairs(edges):
        return {frozenset(components[node] for node in edge) for edge in edges}

    actual_edges = find_missing_edges(
        nodes_df, nodes_df.select("node", "shingles"), 75, part_shingles
    ).collect()
    assert set(map(frozenset, actual_edges)) <= valid_edges
    assert to_component_pairs(actual_edges) == to_component_pairs(valid_edges)
    assert {120, 121} in to_component_pairs(actual_edges)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        zip([1, 2, 3, 4, 5, 5, None, None, -7, 2**40, 8])
    )


@pytest.mark.parametrize("links_per_task", [1000, 5])
def test_connected_components_are_independent_of_task_count(spark, links_per_task):
    nodes = random.Random(3).sample(range(100), 24)
    edges_df = create_literal_df(
        spark, "a long, b long", zip(nodes, nodes[3:], strict=False)
    )
    labels = dict(label_components(edges_df, links_per_task).collect())
    assert [len({labels[node] for node in nodes[chain::3]}) for chain in range(3)] == [
        1,
        1,
        1,
    ]
    assert len(set(labels.values())) == 3
