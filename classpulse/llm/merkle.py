"""A hash tree over a dataset, and proofs that single rows still match it.

Every row is a leaf. The leaves of a source form a tree: runs of three neighbours are hashed
together, level by level, until one digest is left. The sources' digests form a last tree,
whose root stands for the whole dataset. A row is checked by hashing it anew and climbing to
the root with the digests beside its path, which needs no other row.

The tree is stored as node rows. A row holds a subtree of up to six levels and belongs to the
row above it by number; the top row of a source also holds the source's way to the root. A
recursive query lets every leaf climb, one row a step. As all leaves of a source meet near its
top, upper node rows are stored once for every 19,683 leaves below them, so no task has to
serve a whole source.

Digests are 32 bytes each, and several are hashed together as their lower-case hex text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.operators.outliers import running_totals
from classpulse.session import fresh_path

RUN = 3
# Levels in a node row, and leaves below it at the bottom.
STEP = 6
BLOCK = RUN ** STEP
# Leaves that find their upper node rows under one number.
SEGMENT = RUN ** 9


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text; null as a hyphen."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _levels(leaves: str) -> Column:
    """Levels above so many leaves until one digest is left."""
    return F.expr(f"size(filter(sequence(0, 39), k -> power({RUN}, k) < {leaves}))")


def _next_level(digests: Column) -> Column:
    """The digests of a level's runs, one after the other, from those of the level."""
    size = 32 * RUN
    runs = F.sequence(F.lit(0), F.floor((F.length(digests) - 1) / size).cast("int"))
    return F.unhex(F.array_join(F.transform(runs, lambda k: F.sha2(
        F.lower(F.hex(F.substring(digests, k * size + 1, F.lit(size)))), 256)), ""))


def _grow(nodes: DataFrame, most_levels: int, path: str) -> DataFrame:
    """Write the node rows of trees and return (tree, digest) of their tops.

    ``nodes`` are leaves: ``tree``, ``at`` (gapless from 0), ``digest``, ``levels`` (of the tree).
    """
    spark = nodes.sparkSession
    tops = nodes.where("levels = 0").select("tree", "digest")
    names = [f"d{k}" for k in range(STEP + 1)]
    for height in range(-(-most_levels // STEP)):
        blocks = (nodes.where("levels > 0").groupBy("tree", "levels", F.expr(f"at div {BLOCK}").alias("at"))
                  .agg(F.expr("listagg(digest) WITHIN GROUP (ORDER BY at)").alias("d0")))
        for below, above in zip(names, names[1:]):
            blocks = blocks.withColumn(above, _next_level(F.col(below)))
        (blocks.select("tree", "at", F.slice(F.array(*names[:-1]), 1, F.least("levels", F.lit(STEP)))
                       .alias("held"),
                       F.element_at(F.array(*names[1:]), F.least("levels", F.lit(STEP))).alias("digest"),
                       F.greatest(F.col("levels") - STEP, F.lit(0)).alias("levels"))
         .write.parquet(f"{path}/height={height}"))
        nodes = spark.read.parquet(f"{path}/height={height}")
        tops = tops.unionByName(nodes.where("levels = 0").select("tree", "digest"))
    return tops


@dataclass
class Manifest:
    """``leaves`` (numbered rows with their source's digest), ``path`` of the node rows, ``root``."""

    leaves: DataFrame
    path: str
    root: str | None


def _place(height: str, at: str) -> str:
    """The number under which a leaf finds its node row at a height."""
    return f"{at} div (CASE {height} WHEN 0 THEN {BLOCK} ELSE {SEGMENT} END)"


def _ways_up(spark: SparkSession, path: str, trees: DataFrame, levels: int) -> DataFrame:
    """Per source, the runs that its digest goes through on the way to the root, and its
    place in each of them: ``runs`` and ``places``, in order."""
    held = spark.read.schema("at long, held array<binary>, height int").parquet(path).select(
        F.col("at").alias("above"), "height", "held")
    at = f"(tree div bigint(power({BLOCK}, height)) % {BLOCK} div bigint(power({RUN}, k)))"
    steps = (trees.select("tree", F.explode(F.sequence(F.lit(0), F.lit(-(-levels // STEP) - 1))).alias("height"))
             .withColumn("above", F.expr(f"tree div bigint(power({BLOCK}, height + 1))"))
             .join(held, ["height", "above"])
             .select("tree", "height", F.expr(f"""transform(sequence(0, size(held) - 1), k -> struct(
                 substring(held[k], int(32 * ({at} - {at} % {RUN}) + 1), {32 * RUN}) AS run,
                 int({at} % {RUN}) AS place))""").alias("way")))
    ways = F.flatten(F.array_sort(F.collect_list(F.struct("height", "way"))).getField("way"))
    return steps.groupBy("tree").agg(ways.alias("way")).select(
        "tree", F.col("way.run").alias("runs"), F.col("way.place").alias("places"))


def build_manifest(rows: DataFrame, rows_per_task: int = 1_000_000) -> Manifest:
    """The hash tree of ``rows``: ``id``, ``source`` and ``digest`` (see :func:`row_digest`).

    Other columns stay beside the leaves, unless they are named like one of :class:`Manifest`'s.
    Leaves are in order of ``id``, equal ids in order of their digest; sources in order of their
    name's bytes, null first. No rows give no root. A lone leaf is its source's digest.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "manifest")
    extra = [c for c in rows.columns if c not in ("id", "source", "digest")]
    rows.select("id", "source", "digest", *extra, F.lit(1).alias("one")).write.parquet(f"{path}/rows")
    order = [F.asc_nulls_first(c) for c in ("source", "id", "digest")]
    numbered = running_totals(spark.read.parquet(f"{path}/rows"), "one", order, rows_per_task)
    per_source = numbered.groupBy("source").agg(F.min("running").alias("first"),
                                                F.count("*").alias("size"), F.first("one").alias("one"))
    trees = (running_totals(per_source, "one", [F.asc_nulls_first("source")], rows_per_task)
             .select("source", "first", "size", (F.col("running") - 1).alias("tree"),
                     _levels("size").alias("levels")))
    trees.write.parquet(f"{path}/trees")
    trees = spark.read.parquet(f"{path}/trees")
    most = trees.agg(F.count("*").alias("trees"), F.max("levels").alias("levels")).first()
    if not most["trees"]:
        return Manifest(rows.withColumns({
            "tree": F.lit(0), "at": F.lit(0), "heights": F.lit(0), "subroot": F.lit(None)}), path, None)

    leaves = (numbered.alias("n").join(trees.alias("t"), F.col("n.source").eqNullSafe(F.col("t.source")))
              .select("id", "n.source", "digest", *extra, "tree", (F.col("running") - F.col("first")).alias("at"),
                      "levels"))
    subroots = _grow(leaves, most["levels"], f"{path}/sources")
    sources = spark.range(1).select(F.lit(most["trees"]).alias("size")).select(_levels("size")).first()[0]
    of_trees = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), "digest",
                               F.lit(sources).alias("levels"))
    root = _grow(of_trees, sources, f"{path}/root").first()["digest"]

    # A source's node rows, one for each height; a lone leaf has one if there are more sources.
    trees = trees.withColumn("heights", F.greatest(F.ceil(F.col("levels") / STEP),
                                                   F.lit(int(sources > 0))).cast("int"))
    none = "CAST(array() AS array<binary>)"
    rows_of = trees.where("levels = 0 AND heights > 0").select(
        "tree", F.lit(0).cast("long").alias("at"), F.expr(none).alias("held"), F.lit(0).alias("height"))
    if most["levels"]:
        rows_of = rows_of.unionByName(spark.read.schema(
            "tree long, at long, held array<binary>, height int").parquet(f"{path}/sources"))
    rows_of = rows_of.join(trees.select("tree", "size", "heights"), "tree")
    if sources:
        ways = _ways_up(spark, f"{path}/root", trees, sources)
        top = "height = heights - 1"
        rows_of = rows_of.join(ways, "tree").withColumns({
            "runs": F.expr(f"CASE WHEN {top} THEN runs ELSE {none} END"),
            "places": F.expr(f"CASE WHEN {top} THEN places ELSE CAST(array() AS array<int>) END")})
    else:
        rows_of = rows_of.withColumns({"runs": F.expr(none), "places": F.expr("CAST(array() AS array<int>)")})
    served = f"(CASE height WHEN 0 THEN 1 ELSE bigint(power({BLOCK}, height + 1)) div {SEGMENT} END)"
    rows_of.select(
        "tree", "height", F.expr(f"""explode(sequence(at * {served},
            least((at + 1) * {served} - 1, {_place('height', '(size - 1)')})))""").alias("place"),
        F.expr(f"bigint(power({BLOCK}, height))").alias("unit"), F.concat("held", "runs").alias("held"),
        F.size("held").alias("own"), "places").write.parquet(f"{path}/nodes")
    subtrees = trees.select("tree", "heights").join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    leaves.drop("levels").join(subtrees, "tree").write.parquet(f"{path}/leaves")
    return Manifest(spark.read.parquet(f"{path}/leaves"), path, root.hex())


def climb(manifest: Manifest, claimed: DataFrame) -> DataFrame:
    """Fold claimed rows up to the root with the digests stored beside their paths.

    ``claimed`` has a leaf's ``tree``, ``at`` and ``heights`` and the ``digest`` to be checked,
    besides other columns, which are kept. Adds ``proof`` (the digests beside the path, from the
    leaf to the root and left to right) and ``folded``: the root that the claimed row leads to.
    """
    spark = claimed.sparkSession
    if manifest.root is None:
        return claimed.withColumns({"proof": F.lit(b""), "folded": F.col("digest")})
    kept = [c for c in claimed.columns if c != "digest"]
    start = claimed.select(*kept, F.lit(0).alias("height"), F.lit(b"").alias("proof"),
                           F.col("digest").alias("folded"))
    nodes = f"{manifest.path}/nodes"
    if not start.where("heights > 0").limit(1).count():
        return start.drop("height")
    # Levels past the subtree's own are single runs, in which the source's place is known.
    held = f"""int(CASE WHEN k < n.own THEN c.at div n.unit % {BLOCK} div int(power({RUN}, k))
        ELSE get(n.places, k - n.own) END)"""
    before = f"substring(n.held[k], 32 * ({held} - {held} % {RUN}) + 1, 32 * ({held} % {RUN}))"
    after = f"substring(n.held[k], 32 * ({held} + 1) + 1, 32 * ({RUN - 1} - {held} % {RUN}))"
    steps = "sequence(0, size(n.held) - 1)"
    columns = ", ".join(f"`{c}`" for c in kept)
    return spark.sql(f"""
        WITH RECURSIVE climb({columns}, height, proof, folded) AS (
            SELECT * FROM {{start}}
            UNION ALL
            SELECT {', '.join(f'c.`{c}`' for c in kept)}, c.height + 1,
                   aggregate({steps}, c.proof, (seen, k) -> concat(seen, {before}, {after})),
                   aggregate({steps}, c.folded, (inner, k) ->
                       unhex(sha2(lower(hex(concat({before}, inner, {after}))), 256)))
            FROM climb c JOIN {{nodes}} n
              ON n.tree = c.tree AND n.height = c.height AND n.place = {_place('c.height', 'c.at')}
            WHERE c.height < c.heights)
        SELECT {columns}, proof, folded FROM climb WHERE height = heights LIMIT ALL""",
        start=start, nodes=spark.read.parquet(nodes))


def prove_rows(rows: DataFrame, stored: list[Column], claimed: list[Column]) -> DataFrame:
    """Check every row's ``claimed`` values against the hash tree of its ``stored`` ones.

    The first of ``stored`` is the row's id and the second its source. Returns ``id``, the
    hexadecimal digests ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all digests beside
    the path) and ``folded_root``, and ``verified``: whether the claimed values lead to the root.
    Rows may have nulls anywhere and may repeat; no rows give no rows.
    """
    manifest = build_manifest(rows.select(
        stored[0].alias("id"), stored[1].alias("source"), row_digest(stored).alias("digest"),
        row_digest(claimed).alias("claimed")))
    leaves = manifest.leaves.select("id", "tree", "at", "heights", "subroot", F.col("digest").alias("leaf"),
                                    F.col("claimed").alias("digest"))
    hexed = [F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot")]
    folded = F.lower(F.hex("folded"))
    return climb(manifest, leaves).select(
        "id", *hexed, F.lit(manifest.root).alias("root"),
        F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), folded.alias("folded_root"),
        (folded == F.lit(manifest.root)).alias("verified"))
