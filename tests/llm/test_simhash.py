"""Test SimHash fingerprints, tiling and connected components against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyforge.llm import simhash
from tallyforge.llm.components import find_connected_components
from tallyforge.runtime import create_local_df
from tests.support import rows_of


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius=2):
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_fingerprints():
    rng = random.Random(1)
    fingerprints = [
        0,
        1,
        7,
        2**64 - 1,
        2**63 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(150)),
    ]
    for _ in range(700):
        bits_to_flip = rng.sample(range(64), rng.choice((1, 2, 2, 3)))
        fingerprints.append(
            rng.choice((fingerprints[9], rng.choice(fingerprints)))
            ^ sum(1 << bit for bit in bits_to_flip)
        )
    return [value - 2**64 * (value >= 2**63) for value in fingerprints]


@pytest.mark.parametrize("radius, tile_size", [(2, 4), (2, 64), (3, 8), (0, 8)])
def test_tiled_clustering_matches_brute_force(spark, radius, tile_size):
    fingerprints = make_clustered_fingerprints()
    expected = [
        (value, min(component))
        for value, component in reference_components(fingerprints, radius).items()
        if value != min(component)
    ]
    df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    assert rows_of(simhash.cluster_fingerprints(df, radius, tile_size)) == sorted(
        expected
    )


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    df = create_local_df(
        spark, [(2**popcount - 1,) for popcount in range(12)], "fingerprint bigint"
    )
    pairs = simhash.build_tile_pairs(simhash.build_tiles(df, 2, 1), 2).collect()
    expected = [
        (popcount, other_popcount)
        for popcount in range(12)
        for other_popcount in range(popcount, min(popcount + 3, 12))
    ]
    assert (
        sorted((row.members[0].bit_count(), row.others[0].bit_count()) for row in pairs)
        == expected
    )


def test_path_and_star_components_use_smallest_node_as_root(scattered):
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (999, leaf) for leaf in range(100, 200)
    ]
    components_df = find_connected_components(
        create_local_df(scattered, edges, "high bigint, low bigint")
    )
    assert rows_of(components_df) == [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 200), 999)
    ]
