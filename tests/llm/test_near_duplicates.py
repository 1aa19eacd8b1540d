"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from wattshed.llm import queries
from wattshed.llm.components import connected_components
from wattshed.llm.lsh_forest import LSHForest
from wattshed.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wattshed.llm.shingles import JaccardSimilarity
from wattshed.runtime import create_small_dataframe


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def find_component_roots(node_ids, edges):
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts):
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}

    def meets_jaccard_threshold(left, right):
        if not left or 4 * min(len(left), len(right)) < 3 * max(len(left), len(right)):
            return False
        return 7 * len(left & right) >= 3 * (len(left) + len(right))

    roots = find_component_roots(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def collect_by_id(groups_df):
    return {row[0]: row[1:] for row in groups_df.collect()}


def numbered_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_connected_components_handles_chain_star_and_duplicate_edges(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    similarity = JaccardSimilarity(words=1)
    forest = LSHForest()

    def compare_signatures(prefix):
        words = numbered_words(prefix, 80).encode().split()
        left, right = (
            forest.signature(similarity.hashes(b" ".join(part)))
            for part in (words[:70], words[10:])
        )
        return np.frombuffer(left, "u4") == np.frombuffer(right, "u4")

    matches = np.array([compare_signatures(f"w{trial}_") for trial in range(400)])
    assert abs(matches.mean() - 0.75) < 0.01
    assert (
        abs(
            matches.reshape(-1, forest.min_depth).all(axis=1).mean()
            - 0.75**forest.min_depth
        )
        < 0.015
    )


def test_dense_subtree_is_flagged_and_yields_few_candidate_pairs(spark):
    forest = LSHForest(trees=2, region_size=4)
    signature = forest.signature(JaccardSimilarity().hashes(b"the same for all"))
    signatures_df = create_small_dataframe(
        spark,
        [(doc_id, signature) for doc_id in range(500)],
        "doc_id bigint, signature binary",
    )
    pairs = {
        (row.left, row.right) for row in forest.neighbours(signatures_df).collect()
    }
    assert {left for left, right in pairs if left == right} == set(range(500))
    assert 980 < len(pairs) < 1000


def test_dense_cluster_of_near_threshold_variants_matches_brute_force(documents):
    rng = random.Random(2)

    def make_variant(base_text):
        words = base_text.split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = rng.choice(["", "x", f"y{rng.random()}"])
        return " ".join(words)

    base_texts = [numbered_words("a", 64), numbered_words("b", 75)]
    variants = [
        *base_texts,
        *(make_variant(rng.choice(base_texts)) for _ in range(400)),
    ]
    texts = dict(zip(rng.sample(range(10_000), len(variants)), variants))
    expected = brute_force(texts)
    assert 20 < len({root for _, root, _ in expected.values()}) < 300
    assert (
        collect_by_id(
            near_duplicate_groups(
                documents(texts.items()), forest=LSHForest(region_size=2)
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_threshold_boundary(documents):
    texts = {
        0: None,
        1: "",
        2: " \t\n",
        3: "Two Words",
        4: "two\x0bwords",
        5: "É a",
        6: "é a",
        7: "two\xa0words",
    }
    texts |= {8: numbered_words("a", 79), 9: numbered_words("a", 104)}
    texts |= {10: numbered_words("b", 78), 11: numbered_words("b", 104)}
    texts |= {-12: numbered_words("c", 100_000), 13: numbered_words("c", 90_000)}
    docs_df = documents([*texts.items(), (3, "Two Words"), (None, "two words")])
    docs_df = docs_df.withColumns(
        {name: F.lit("taken") for name in ("kept", "root", "signature", "_place")}
    )
    groups_df = near_duplicate_groups(docs_df)
    assert groups_df.count() == 16
    assert collect_by_id(groups_df) == brute_force(texts) | {None: (1, None, True)}
    assert [collect_by_id(groups_df)[doc_id][1] for doc_id in (1, 4, 6, 9, 11, 13)] == [
        1,
        3,
        6,
        8,
        11,
        -12,
    ]

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        -12,
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        10,
        11,
    ]


def test_handles_empty_table(documents):
    assert drop_near_duplicates(documents([])).collect() == []


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_by_id(queries.near_duplicates(spark, sample_dir)) == brute_force(
        sample_texts
    )
