"""Fingerprints against a bit-by-bit count, groups against comparing every pair."""

import random
import re

import xxhash

from skytrack.llm.components import connected_components
from skytrack.llm.simhash import BKTree, group_near_duplicates, link_fingerprints


def groups(nodes, links):
    """Smallest reachable node of each node, by spreading labels until nothing changes."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def plain_fingerprint(text, shingle=3):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(w[i : i + shingle]) for i in range(max(len(w) - shingle + 1, 1))] if w else []
    h = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def signed(x):
    return x - 2**64 if x >> 63 else x


def test_groups_of_documents(documents):
    rng = random.Random(8)
    base = [" ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(300)) for _ in range(12)]
    pairs = [(i, b) for i, b in enumerate(base)]
    for i in range(60):
        words = rng.choice(base).split()
        words[rng.randrange(300)] = "Changed"
        pairs.append((100 + i, " ".join(words)))
    pairs += [(200, None), (201, ""), (202, " \n"), (203, "One"), (204, "one\ttwo É"), (205, "x " * 70_000), (5, base[5]), (5, "other text")]
    rows = group_near_duplicates(documents(pairs, fingerprint=1, shard="s")).collect()
    prints = sorted((i, signed(plain_fingerprint(t))) for i, t in pairs)
    assert sorted((r.doc_id, r.fingerprint) for r in rows) == prints
    values = {f for _, f in prints}
    label = groups(values, [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2 or bin((a ^ b) % 2**64).count("1") <= 2])
    least = {}
    for i, f in prints:
        least[label[f]] = min(least.get(label[f], i), i)
    assert sorted((r.doc_id, r.component_id) for r in rows) == sorted((i, least[label[f]]) for i, f in prints)
    assert len(set(least.values())) < len(pairs) - 20


def test_large_shards_are_split_without_losing_links(spark):
    rng = random.Random(4)
    values = {signed((0xABCDEF0123456789 ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 5])))) % 2**64) for _ in range(250)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    for limit in (2048, 20):
        links = [(r.a, r.b) for r in link_fingerprints(frame, 2, max_shard=limit).collect()]
        assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)
        assert groups(values, links) == groups(values, close)


def test_tree_finds_all_within_radius():
    rng = random.Random(1)
    values = {rng.getrandbits(12) for _ in range(400)}
    tree = BKTree()
    assert tree.near(3, 2) == []
    for v in values:
        tree.add(v)
    for radius in (0, 1, 3):
        assert sorted(tree.near(77, radius)) == sorted(v for v in values if (v ^ 77).bit_count() <= radius)


def test_components_of_paths_stars_and_rings(spark):
    rng = random.Random(2)
    path = list(range(60))
    rng.shuffle(path)
    links = list(zip(path, path[1:])) + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (200, 201)]
    frame = spark.createDataFrame(links + [(7, None), (300, 300)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    want = groups({n for link in links for n in link}, links)
    assert {**want, **got} == want and set(want) - set(got) == {n for n in want if want[n] == n and n not in got}


def test_empty_table(documents):
    assert group_near_duplicates(documents([])).count() == 0
