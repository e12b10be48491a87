import hashlib

import pytest
from pyspark.sql import functions as F

from classpulse.llm import merkle


# Needs a second node row above the first, under several numbers.
BLOCKS = merkle.SEGMENT * 2 + 100


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values):
    texts = [None if v is None else str(v) for v in values]
    return digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb_all(leaves):
    """The top of a tree and, per leaf, the digests beside its path, level by level."""
    level, at, beside = list(leaves), list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        runs = [level[k:k + 3] for k in range(0, len(level), 3)]
        beside = [b + "".join(d for k, d in enumerate(runs[p // 3]) if k != p % 3)
                  for b, p in zip(beside, at)]
        level, at = [digest("".join(r)) for r in runs], [p // 3 for p in at]
    return level[0], beside


def directly(rows):
    """(id, leaf) -> (subroot, digest of the proof), and the root."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted(((r[0], row_digest(r)) for r in rows if r[1] == source),
                        key=lambda x: (x[0] is not None, x))
        trees.append((leaves, *climb_all([d for _, d in leaves])))
    root, above = climb_all([top for _, top, _ in trees])
    return {leaf: (top, digest(own + up)) for (leaves, top, beside), up in zip(trees, above)
            for leaf, own in zip(leaves, beside)}, root


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [3, 28, 1, 30], [800, 5], [1] * 30 + [83]])
def test_proofs_match_a_tree_built_directly(spark, sizes):
    rows = [(k * 1000 + i, None if k == 1 else f"ß{k}", f"text\n{i}") for k, n in enumerate(sizes)
            for i in range(n)]
    df = spark.createDataFrame(rows, "id long, source string, text string").repartition(4)
    columns = [F.col(c) for c in df.columns]
    changed = [*columns[:2], F.when(F.col("id") % 2 == 0, F.lit("changed")).otherwise(F.col("text"))]
    got = merkle.prove_rows(df, columns, changed).collect()
    wanted, root = directly(rows)
    assert {(r.id, r.leaf): (r.subroot, r.proof_sha256) for r in got} == wanted
    assert len(got) == len(rows) and {r.root for r in got} == {root}
    assert all(r.verified == (r.id % 2 == 1) == (r.folded_root == root) for r in got)


def test_a_deep_tree_shares_upper_rows_by_segment(spark):
    df = spark.range(BLOCKS).select("id", F.lit("a").alias("source"))
    columns = [F.col("id"), F.col("source")]
    proofs = merkle.prove_rows(df, columns, columns)
    assert proofs.where("verified").count() == BLOCKS
    rows = [(k, "a") for k in range(BLOCKS)]
    wanted, root = directly(rows)
    for r in proofs.where("id % 9001 = 7").collect():
        assert (r.subroot, r.proof_sha256) == wanted[r.id, r.leaf] and r.root == root


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "text")]
    got = merkle.prove_rows(odd_docs, columns, columns).collect()
    wanted, root = directly([tuple(r) for r in odd_docs.select(*columns).collect()])
    assert len(got) == odd_docs.count() and all(r.verified and r.root == root for r in got)
    # Equal rows are leaves of their own, each with a proof for its place.
    assert {(r.id, r.leaf) for r in got} == set(wanted)
    assert merkle.prove_rows(no_docs, columns, columns).count() == 0
