import random

import numpy as np
import pytest
import xxhash

from classpulse.llm.components import connected_components
from classpulse.llm.exact_dedup import find_exact_duplicates
from classpulse.llm.simhash import (drop_near_duplicates, fingerprint, fingerprint_links,
                                    group_near_duplicates)


def components(nodes, linked):
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


@pytest.mark.parametrize("frequent", [1, 512])
def test_exact_duplicates(spark, odd_docs, no_docs, frequent):
    rows = find_exact_duplicates(odd_docs, frequent=frequent).collect()
    assert len(rows) == odd_docs.count()
    groups = {}
    for r in rows:
        groups.setdefault("".join((r.row.text or "").split()), []).append(r)
    for group in groups.values():
        best = min(group, key=lambda r: (-len(r.row.text or ""), r.row.doc_id is None, r.row.doc_id or 0))
        assert [r.kept for r in group].count(True) == 1
        assert {r.keep_id for r in group} == {best.row.doc_id}
        assert {r.group_size for r in group} == {len(group)}
    assert find_exact_duplicates(no_docs).count() == 0


def test_fingerprint_by_definition():
    text = "A b\x0bC d e \t F"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e", "d e f")]
    bits = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) > 2)
    assert fingerprint(text, 3) % (1 << 64) == bits
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_all_near_fingerprints(spark, max_bits):
    draw = random.Random(max_bits)
    values = {draw.getrandbits(64) for _ in range(60)}
    for _ in range(150):  # chains of small changes
        values.add(draw.choice(sorted(values)) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    centre = draw.getrandbits(64)  # a crowd around one value
    values |= {centre ^ 1 << draw.randrange(40) ^ 1 << draw.randrange(40) for _ in range(120)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits)
    assert all(0 < ((r.a ^ r.b) % (1 << 64)).bit_count() <= 2 for r in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    wanted = components(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= max_bits)
    assert {v: roots.get(v, v) for v in signed} == wanted


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(200).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.root for r in connected_components(links).collect()} == {0}
    assert connected_components(links.where("false")).count() == 0


def test_near_duplicate_groups_and_survivors(spark, odd_docs, no_docs):
    groups = group_near_duplicates(odd_docs).collect()
    same = {r.component_id for r in groups if r.fingerprint == fingerprint(None, 3)}
    assert len(groups) == odd_docs.count() and same == {4}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.root for r in groups})
    assert drop_near_duplicates(no_docs).count() == 0
