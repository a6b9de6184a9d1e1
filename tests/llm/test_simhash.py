import random

import pytest
import xxhash

from nthwise.llm.components import connected_components
from nthwise.llm.simhash import (
    drop_near_duplicates,
    hamming_edges,
    near_duplicate_groups,
)
from tests.helpers import assert_rows, table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    words_of,
)

ALL_BITS = (1 << 64) - 1


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) & ALL_BITS).bit_count()


def plain_fingerprint(text: str | None) -> int:
    words = words_of(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def test_near_duplicate_groups_match_brute_force(spark, any_scale):
    originals = [generate_prose(seed, 400) for seed in range(6)]
    variants = [
        f"{text} {generate_prose(seed, seed % 4)}"
        for text in originals
        for seed in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *variants,
        originals[0].replace("k", "K").replace(" ", "\n "),
        generate_prose(9, 70_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_components(range(len(texts)), edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    actual = collect_by_id(
        near_duplicate_groups(documents(spark, texts)), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in component_ids.items()
    }


@pytest.mark.parametrize(
    ("max_distance", "segments", "crowd"),
    [(2, 2, 1000), (2, 2, 3), (2, 3, 0), (3, 2, 5), (1, 4, 5), (0, 2, 1)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, segments, crowd
):
    rng = random.Random(7)
    fingerprints = {0, ALL_BITS, 1 << 63, rng.getrandbits(64)}
    while len(fingerprints) < 300:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    fingerprints = sorted(map(signed, fingerprints))
    fingerprints_df = table(
        spark, "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    edges = hamming_edges(fingerprints_df, max_distance, segments, crowd).collect()
    reference_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if distance(a, b) <= max_distance
    ]
    assert set(map(tuple, edges)) <= set(reference_edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


@pytest.mark.parametrize("task_links", [0, 40, 10_000])
def test_connected_components_on_path_and_star_graphs(spark, task_links):
    edges = [
        *((n, n + 1) for n in range(200)),
        *((-5, n) for n in range(1000, 1100)),
        (500, 501),
        (501, 500),
    ]
    edges_df = table(spark, "a bigint, b bigint", [*edges, (7, 7), (None, 3)])
    actual = dict(connected_components(edges_df, task_links).collect())
    nodes = {node for edge in edges for node in edge}
    assert set(actual) == nodes and len(set(actual.values())) == 3
    assert reference_components(nodes, actual.items()) == reference_components(
        nodes, edges
    )


def test_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_prose(seed, 50) for seed in range(3))
    docs = documents(
        spark,
        [
            (None, text_a),
            (5, text_a),
            (5, text_a),
            (9, text_a),
            (9, text_b),
            (None, text_c),
            (3, None),
            (4, ""),
        ],
    )
    expected_groups = [
        (None, 5),
        (5, 5),
        (5, 5),
        (9, 5),
        (9, 9),
        (None, None),
        (3, 3),
        (4, 3),
    ]
    assert_rows(
        near_duplicate_groups(docs).select("doc_id", "component_id"), expected_groups
    )
    deduplicated_rows = [(5, text_a), (9, text_b), (None, text_c), (3, None)]
    assert_rows(
        drop_near_duplicates(docs),
        [(*row, *CONFLICTING_COLUMNS) for row in deduplicated_rows],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
