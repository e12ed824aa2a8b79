"""SimHash groups and connected components against brute force."""

import random

import numpy as np
import xxhash

from quakelake.llm.components import connected_components
from quakelake.llm.simhash import fingerprint, keep_one_of_each, link_shard, near_duplicate_groups, plant_tree, route
from tests.llm.helpers import documents, words


def smallest_reachable(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints_follow_the_majority_of_shingles():
    rng = random.Random(1)
    for text in [None, "", " \t\n", "One", "one TWO", "É é x\x0by", "a b c " * 50, words(rng, 400)]:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(7, k) for k in range(500, 700)] + [(3, 3)]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(edges, "u long, v long")).collect()))
    linked = {n for a, b in edges if a != b for n in (a, b)}
    expected = smallest_reachable(linked, [e for e in edges if e[0] != e[1]])
    assert found == expected
    assert connected_components(spark, spark.createDataFrame([], "u long, v long")).count() == 0


def test_shards_lose_no_link():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = base[:800] ^ (np.uint64(1) << rng.integers(0, 63, 800).astype(np.uint64)) ^ np.uint64(5)
    values = np.unique(np.concatenate([base, near, near[:200] ^ np.uint64(7 << 20)]))
    row, shard, home = route(values, *plant_tree(values[::7], 4), 3)
    assert home.sum() == len(values)
    links = set()
    for number in range(16):
        own = shard == number
        u, v = link_shard(values[row[own]], home[own], 3)
        links |= set(zip(u.tolist(), v.tolist()))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    nodes = values.tolist()
    expected = smallest_reachable(nodes, zip(values[a].tolist(), values[b].tolist()))
    assert smallest_reachable(nodes, links) == expected


def test_groups_and_what_stays(spark):
    rng = random.Random(4)
    long = words(rng, 3000)
    texts = [words(rng, 50), long, None, "", long, long + " end", "  ", words(rng, 60)]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(spark, docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 2, 4: 1, 5: 1, 6: 2, 7: 7}
    kept = keep_one_of_each(spark, docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 7]
    assert kept.columns == docs.columns
    assert near_duplicate_groups(spark, docs.limit(0)).count() == 0


def test_missing_and_shared_ids_lose_no_text(spark):
    rng = random.Random(6)
    a, b, c, d, e = (words(rng, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (2**60 + 1, e), (None, e)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (5, c), (5, d), (2**60 + 1, e)], key=str)
