import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from roadlake.llm.golay import GolayCode, bit_flip_masks
from roadlake.llm.queries import simhash_components
from roadlake.llm.simhash import link_fingerprints
from roadlake.sources.inputs import create_small_df
from tests.llm.corpus import (
    documents,
    in_order,
    lower_ascii,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return find_connected_components(fingerprints, edges)


def generate_near_duplicates(count):
    words = split_words(generate_text("drift", 400))
    for step in range(count):
        words[step * 37 % 400] = f"edit{step}"
        yield " ".join(words)


def test_words_within_hamming_distance_two_share_golay_index():
    code = GolayCode()
    words = np.random.default_rng(0).integers(2**23, size=3000)
    word_indices = code.nearby_indices(words)
    decoded = code.decode(words[:, None] ^ bit_flip_masks(23, 1))
    assert list(map(set, word_indices)) == list(map(set, decoded))
    assert {len(set(indices)) for indices in word_indices} == {
        1,
        6,
    } and word_indices.max() < 4096
    for mask in bit_flip_masks(23, 2):
        neighbor_indices = code.nearby_indices(words ^ mask)
        assert (
            (word_indices[:, :, None] == neighbor_indices[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


def test_fingerprints_and_components_match_brute_force(spark, stored):
    texts = [
        *generate_near_duplicates(60),
        *(generate_text(n % 20, 100) for n in range(30)),
        "A b",
        "a\tB",
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = reference_groups([value for _, value in fingerprints], 2)

    def get_component_id(value):
        return min(
            (n for n, v in fingerprints if v in components[value] and n is not None),
            default=None,
        )

    expected = [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    ]
    assert max(map(len, components.values())) > 3
    assert in_order(simhash_components(spark, stored(rows)).collect()) == in_order(
        expected
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 1000), (2, 3), (1, 1), (3, 8), (4, 1000)]
)
def test_edges_yield_same_components_as_brute_force(spark, distance, bucket_limit):
    rng, values = random.Random(distance), set()
    for cluster_center in [rng.getrandbits(64) for _ in range(40)]:
        for _ in range(rng.choice([2, 3, 30])):
            values.add(
                cluster_center
                ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints = [value - 2**63 for value in values]
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, bucket_limit).collect()
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )
