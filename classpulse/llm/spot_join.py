"""Near-copies among all documents by their spot signatures.

Only sets of similar length can be alike, so sets are put into length classes and compared
within a class and with the class below. In a class, two alike sets share one of their rarest
signatures; only sets that do are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classpulse.llm.components import connected_components
from classpulse.llm.spotsigs import HASH_DIGITS, learn_anchors, signature_set, spot_fingerprint

FOUND = "a long, b long, linked long"


def length_class(size: Column, least: float) -> Column:
    """A class for each set size: sizes two classes apart cannot be ``least`` alike."""
    return F.floor(F.log(size.cast("double")) / -F.log(F.lit(least)) + 1e-9).cast("int")


def rare_signatures(sets: DataFrame, least: float) -> DataFrame:
    """``node``, ``size`` and ``rare``: the signatures of which two alike sets share one.

    Sets of ``size`` signatures that are ``least`` alike have ceil(least x size) in common, so
    they share one of the others plus one, taken in any fixed order; here the rarest first.
    Signatures that no other set has are left out.
    """
    each = sets.select("node", F.explode(F.expr(
        f"transform(sequence(0, length(fingerprint) div {HASH_DIGITS} - 1), "
        f"k -> substring(fingerprint, k * {HASH_DIGITS} + 1, {HASH_DIGITS}))")).alias("signature"))
    counts = each.groupBy("signature").agg(F.count("*").alias("sets"))
    in_order = each.join(counts, "signature").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("sets", "signature"))).alias("all"))
    size = F.size("all")
    first = F.slice("all", F.lit(1), size - F.ceil(size * F.lit(least) - 1e-9).cast("int") + 1)
    return in_order.select("node", size.alias("size"), F.transform(
        F.filter(first, lambda s: s["sets"] > 1), lambda s: s["signature"]).alias("rare"))


def compare_blocks(least: float):
    """Compares the sets of one signature and pair of blocks, which arrive one after another.

    Yields for each set how many documents it is linked to, and enough links to connect all
    that are connected: fewer than there are sets, never all pairs.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple] = []
        for (signature, _, low, high), group in itertools.groupby(rows, key=lambda r: r[:4]):
            members = [(node, home, block, copies, signature_set(prints), rare, set(rare))
                       for *_, node, home, block, copies, prints, rare in group]
            linked = dict.fromkeys((m[0] for m in members), 0)
            root = {node: node for node in linked}

            def top(node: int) -> int:
                while root[node] != node:
                    root[node] = node = root[root[node]]
                return node

            for x, y in itertools.combinations(members, 2):
                small, large = sorted((len(x[4]), len(y[4])))
                if not (x[1] or y[1]) or low != high and x[2] == y[2] or small < least * large - 1e-9:
                    continue
                # A pair that shares several rare signatures counts under the first.
                if next(s for s in x[5] if s in y[6]) != signature:
                    continue
                shared = len(x[4] & y[4])
                if shared < least * (small + large - shared) - 1e-9:
                    continue
                linked[x[0]] += y[3]
                linked[y[0]] += x[3]
                a, b = top(x[0]), top(y[0])
                if a != b:
                    root[a] = b
                    found.append((x[0], y[0], 0))
            found += [(node, node, n) for node, n in linked.items() if n]
            if len(found) > 10_000:
                yield _batch(found)
                found = []
        yield _batch(found)

    return compare


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)],
                                      ["a", "b", "linked"])


def compared_sets(sets: DataFrame, least: float, block: int) -> DataFrame:
    """Links and numbers of links (``a``, ``b``, ``linked``) of all sets at least ``least`` alike.

    The sets under one signature are cut into blocks of about ``block``, and each pair of blocks
    is a group of its own, so a signature that very many sets share is spread over many tasks.
    """
    rare = rare_signatures(sets.where("fingerprint != ''"), least).where("size(rare) > 0").checkpoint()
    place, own = ["signature", "class"], length_class(F.col("size"), least)
    keys = (rare.select("node", own.alias("own"), F.explode("rare").alias("signature"))
            .select("node", "signature", "own", F.explode(F.array("own", F.col("own") + 1)).alias("class"))
            .select("node", *place, (F.col("own") == F.col("class")).alias("home")))
    crowds = (keys.groupBy(*place).agg(F.count("*").alias("members"), F.max("home").alias("homes"))
              .where("members > 1 AND homes")
              .select(*place, F.ceil(F.col("members") / block).cast("int").alias("blocks")))
    placed = (keys.join(crowds, place)
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    group = [*place, "low", "high"]
    return (placed.select("node", *place, F.least("block", "other").alias("low"),
                          F.greatest("block", "other").alias("high"), "home", "block")
            .join(sets.select("node", "copies", "fingerprint"), "node").join(rare, "node")
            .select(*group, "node", "home", "block", "copies", "fingerprint", "rare")
            .repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(compare_blocks(least), FOUND))


def similar_documents(docs: DataFrame, least: float = 0.7, id_col: str = "doc_id",
                      text_col: str = "text", chain: int = 2, block: int = 128) -> DataFrame:
    """Find near-copies: documents whose signature sets have a Jaccard similarity of ``least``.

    Signatures are fewer than word shingles, so their likeness varies more: the default finds
    texts that share 0.8 of their five-word shingles, and many that share 0.6.

    Returns one row per input row: ``doc_id``, ``class_id``, the smallest id that a chain of
    near-copies leads to, its own included, and ``links``, the number of other rows that are
    near-copies of this one. Texts without words, null ones included, are copies of each
    other. Null ids take part, but name a class only if it has no other id.

    Rows with equal signatures are compared once. Comparing a family of n different texts that
    are all near-copies takes n x n steps, spread over many tasks; no link is skipped.
    """
    if not 0 < least < 1:
        raise ValueError("least must be between 0 and 1")
    prints = docs.select(F.col(id_col).alias("doc_id"), spot_fingerprint(
        F.col(text_col), learn_anchors(docs, text_col), chain).alias("fingerprint")).checkpoint()
    sets = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    found = compared_sets(sets, least, block).checkpoint()
    roots = connected_components(found.where("a != b"))
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    rooted = sets.join(roots, "node", "left").join(linked, "node", "left").select(
        "fingerprint", "first", F.coalesce("root", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("links"))
    named = rooted.groupBy("root").agg(F.min("first").alias("class_id"))
    return (prints.join(rooted.join(named, "root").select("fingerprint", "class_id", "links"), "fingerprint")
            .select("doc_id", "class_id", "links"))
