import random
import re

import numpy as np
import pytest
import xxhash
from freqmoments.llm import components, simhash


def brute_fingerprint(text):
    words = [w.lower() for w in re.findall(rb"[^\x20\x09-\x0D]+", text.encode())]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, prints, bits=3):
    """Smallest id reachable, by comparing every pair."""
    least = list(range(len(ids)))
    near = [[j for j in range(len(ids)) if (prints[i] ^ prints[j]).bit_count() <= bits] for i in range(len(ids))]
    changed = True
    while changed:
        changed = False
        for i, js in enumerate(near):
            low = min(least[j] for j in js)
            if low < least[i]:
                least[i], changed = low, True
    return {ids[i]: min(ids[j] for j in range(len(ids)) if least[j] == least[i]) for i in range(len(ids))}


@pytest.mark.parametrize("text", ["", " \t ", "One", "one TWO", "a b c d a b c É é", "x " * 500, "a\x0bb\x1cc\x85d　e"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == brute_fingerprint(text)


def planted(seed, count):
    """Random fingerprints, some with a chain of neighbours one to four bits away."""
    pick = random.Random(seed)
    out = []
    while len(out) < count:
        value = pick.getrandbits(64)
        for _ in range(pick.choice([1, 1, 1, 2, 3, 40])):
            out.append(value)
            for _ in range(pick.randint(0, 4)):
                value ^= 1 << pick.randrange(64)
    return out[:count]


@pytest.mark.parametrize("shard,leaf", [(40, 4), (100_000, 8), (100_000, 1000)])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, shard, leaf):
    monkeypatch.setattr(simhash, "SHARD", shard)
    monkeypatch.setattr(simhash, "LEAF", leaf)
    prints = planted(shard + leaf, 900)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    pairs = [(r.a, r.b) for r in simhash.link_fingerprints(frame).collect()]
    unsigned = sorted(set(prints))
    place = {int(np.uint64(p).view(np.int64)): i for i, p in enumerate(unsigned)}
    a, b = (np.array([place[p[k]] for p in pairs]) for k in (0, 1))
    found = components.label_least(len(unsigned), a, b)
    assert dict(enumerate(found.tolist())) == brute_components(range(len(unsigned)), unsigned)


def test_components_of_chains_stars_and_rings(spark):
    pick = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    names = list(range(300))
    pick.shuffle(names)
    edges = [(names[a], names[b]) for a, b in edges]
    found = {r.node: r.root for r in components.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {}
    for low, high in ((0, 61), (100, 160), (200, 209)):
        want |= {names[i]: min(names[low:high]) for i in range(low, high)}
    assert found == want


def test_documents_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base + " more"), (9, "other text here"), (7, None), (8, ""), (4, base), (4, base), (None, base), (None, "alone in the world")]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, root long")
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    prints = [brute_fingerprint(t or "") for _, t in rows]
    assert (prints[0] ^ prints[1]).bit_count() <= 3
    assert found == sorted([(5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (4, 3), (4, 3), (None, 3), (None, None)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base + " more"), (3, base + " more"), (9, "other text here"), (9, "a second text under this id"), (None, base), (None, "alone")]
    docs = spark.createDataFrame([(i, t, n, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, row long, root long")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, base + " more"), (9, "other text here"), (9, "a second text under this id"), (None, "alone")], key=str
    )
    assert simhash.one_of_each(docs.limit(0)).count() == 0
