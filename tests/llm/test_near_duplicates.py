import random
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from syncwright.llm.components import connected_components
from syncwright.llm.embedding_dedup import near_duplicate_vectors
from syncwright.llm.simhash import close_pairs, drop_near_duplicates, fingerprints, near_duplicates

from .samples import documents, odd_rows, row, sentence


def components(nodes, linked):
    """The smallest node reachable from each, by search over all pairs."""
    root = {}
    for start in sorted(nodes):
        if start not in root:
            queue = [start]
            while queue:
                node = queue.pop()
                if node not in root:
                    root[node] = start
                    queue += [other for other in nodes if other not in root and linked(node, other)]
    return root


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(1000, i) for i in range(1001, 1300)] + [(rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)]
    nodes = {n for edge in edges for n in edge}
    pairs = {frozenset(edge) for edge in edges}
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = components(nodes, lambda a, b: frozenset((a, b)) in pairs)
    assert {n: found.get(n, n) for n in nodes} == expected


@pytest.mark.parametrize("group", [16_384, 20])
def test_every_close_pair_is_linked(spark, group):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for center in list(prints)[:12]:
        for _ in range(20):
            prints.add(center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), group=group)
    roots = {r.node: r.root for r in connected_components(links).collect()}

    def close(a, b):
        return ((a ^ b) & (1 << 64) - 1).bit_count() <= 3

    assert {n: roots.get(n, n) for n in signed} == components(signed, close)


def test_documents_are_grouped_by_fingerprint(spark):
    rng = random.Random(7)
    rows = []
    for i in range(40):
        words = sentence(rng, rng.randint(30, 200)).split()
        rows.append(row(100 - i, " ".join(words)))
        for copy in range(i % 4):
            changed = list(words)
            changed[rng.randrange(len(words))] = "Changed"
            rows.append(row(1000 + 10 * i + copy, "\n".join(changed)))
    rows += odd_rows()
    expected = [(r[0], plain_fingerprint(r[1])) for r in rows]
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64)) for r in found) == sorted((str(i), p) for i, p in expected)
    root = components({p for _, p in expected}, lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = defaultdict(lambda: None)
    for doc_id, print_ in expected:
        if doc_id is not None:
            held = smallest[root[print_]]
            smallest[root[print_]] = doc_id if held is None else min(held, doc_id)
    assert all(r.component_id == smallest[root[r.fingerprint % (1 << 64)]] for r in found)
    kept = drop_near_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert kept.count() == len(set(root.values()))
    assert near_duplicates(documents(spark, [])).count() == 0 == drop_near_duplicates(documents(spark, [])).count()
    assert fingerprints(documents(spark, [row(1, "One two")])).first().fingerprint % (1 << 64) == xxh64_intdigest(b"one two", 42)


@pytest.mark.parametrize("tile", [4096, 16])
def test_vectors_are_linked_by_exact_cosine(spark, tile):
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(12, 24))
    vectors = np.repeat(centers, 10, 0) + rng.normal(size=(120, 24)) * rng.uniform(0.05, 0.5, (120, 1))
    vectors[5] = vectors[3]
    rows = [(i + 1, v.astype(np.float32).tolist(), int(i % 3 == 0), "x") for i, v in enumerate(vectors)]
    rows += [(200, None, 1, "x"), (201, [0.0] * 24, 1, "x"), (202, [float("nan")] * 24, 1, "x"), (203, [None] * 24, 1, "x")]
    rows += [(204, rows[0][1], None, "x"), (205, [1.0], 1, "x"), (206, [2.0], 1, "x"), (207, [], 1, "x"), (208, [float("inf"), 1.0], 0, "x")]
    rows += [(209, rows[3][1], rows[3][2], "x"), (1, rows[0][1], 1, "x"), (None, None, None, None)]
    schema = "vec_id long, embedding array<float>, label int, node string"

    def cosine(a, b):
        if a[1] is None or b[1] is None or a[2] is None or a[2] != b[2] or len(a[1]) != len(b[1]) or None in a[1] or None in b[1]:
            return -1
        x, y = np.array(a[1], float), np.array(b[1], float)
        with np.errstate(all="ignore"):
            value = x @ y / np.sqrt((x @ x) * (y @ y)) if len(x) else -1
        return value if np.isfinite(value) else -1

    at = range(len(rows))
    links = [[j for j in at if j != i and cosine(rows[i], rows[j]) >= 0.93] for i in at]
    root = components(at, lambda i, j: j in links[i])
    ids = defaultdict(list)
    for i in at:
        ids[root[i]].append(rows[i][0])
    expected = sorted(str((rows[i][0], len(links[i]), min(ids[root[i]], key=lambda x: (x is None, x)))) for i in at)
    found = near_duplicate_vectors(spark.createDataFrame(rows, schema), tile=tile).collect()
    assert sorted(str((r.vec_id, r.n_links, r.component_id)) for r in found) == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
