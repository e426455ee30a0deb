"""Test the Jaccard shingle join and connected components against all-pairs comparison."""

import random
from itertools import combinations

import pytest

from meterlake.llm.components import connected_components
from meterlake.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from meterlake.llm.staging import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_documents_df,
    apply_random_edits,
    make_random_text,
    split_words,
)


def get_shingles(text):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def find_similar_pairs(shingle_sets):
    for (id_a, a), (id_b, b) in combinations(sorted(shingle_sets.items()), 2):
        if a and 5 * len(a & b) >= 4 * len(a | b):
            yield id_a, id_b, len(a & b) / len(a | b)


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    base_text = make_random_text(rng, 120)
    boilerplate = make_random_text(rng, 90)
    edit_chain = [make_random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[base_text] * 10,
        *(apply_random_edits(rng, base_text, rng.randrange(1, 7)) for _ in range(70)),
        *(
            f"{boilerplate} {make_random_text(rng, rng.randrange(5, 25))}"
            for _ in range(30)
        ),
        *("Two Words", "two\nwords", "two words more", "ÉTÉ", "été"),
        *("a b c d e f g h", "a b c d e f g h i", "a b c d e f g"),
    ]
    return list(zip(rng.sample(range(-30, 2000), len(texts)), texts))


@pytest.mark.parametrize("piece_shingles", [400_000, 1500])
def test_groups_match_brute_force(spark, rows, piece_shingles):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    expected = [
        (node, len(shingle_sets[node]), root)
        for node, root in find_component_roots(
            shingle_sets, find_similar_pairs(shingle_sets)
        ).items()
    ]
    result = near_duplicate_groups(
        make_documents_df(spark, rows), piece_shingles=piece_shingles
    )
    assert sort_rows(
        result.select("doc_id", "n_shingles", "component_id").collect()
    ) == sort_rows(expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    canonical_ids, duplicate_pairs = {}, []
    for doc_id, text in sorted(rows):
        if (shingles := get_shingles(text)) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            duplicate_pairs.append((canonical_ids[shingles], doc_id, 1.0))
    expected = [
        *duplicate_pairs,
        *find_similar_pairs(
            {canonical_id: shingles for shingles, canonical_id in canonical_ids.items()}
        ),
    ]
    pairs = similar_pairs(make_documents_df(spark, rows), piece_shingles=3000)
    assert sort_rows(pairs.collect()) == sort_rows(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (3, "c d"),
        (5, "A B"),
        (None, "c d"),
        (None, "e"),
        (7, None),
    ]
    result = drop_near_duplicates(make_documents_df(spark, [*rows, (8, "")]))
    assert sort_rows(result.collect()) == sort_rows(
        [(3, "a b"), (3, "c d"), (None, "e"), (7, None), (8, "")]
    )


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 400)), (7, 7)]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), stored
    )
    assert sort_rows(result.collect()) == sort_rows(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
