"""Merkle manifest of a dataset: one digest that vouches for every record, and
for each record a proof that it belongs to it.

Records are grouped into trees (one per source, say). The digests of three
consecutive nodes are hashed to their parent until one is left, the tree's own
digest; these, ordered by tree, are hashed the same way to the dataset's root.

Only every fifth level of a tree is stored. A proof needs the siblings of all
levels: they are computed again for one aligned subtree (243 stored nodes and
what lies above them) at a time, given to the proofs of its nodes, and dropped.
So the manifest holds little more than one digest per record, and neither a
task nor the calling program ever sees a whole tree.

Defined results: a null tree is a tree of its own and comes first; null keys come
first within a tree; records of equal key are ordered by digest, so repeated rows
give the same root in any order. An empty dataset has no root and no proofs.
Columns other than those named are carried along unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.places import placed

RUN = 3
STORED_EVERY = 5
BLOCK = RUN**STORED_EVERY


def record_digest(*fields: Column) -> Column:
    """Hexadecimal SHA-256 of the fields, each written as its length in bytes, a
    colon and its text, or as a hyphen if it is null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, RUN), ""), 256))


def _subtrees(level: DataFrame, *carried: str) -> DataFrame:
    """One row per aligned subtree: its stored ``nodes`` in order, and the digests
    of the levels above them as ``level0`` to ``level5``.

    ``height`` is how many of these levels exist; further ones repeat the top."""
    height = sum((F.col("size") > RUN**i).cast("int") for i in range(STORED_EVERY))
    subtrees = (
        level.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest", *carried))).alias("nodes"))
        .withColumn("height", height)
        .withColumn("level0", F.transform("nodes", lambda n: n["digest"]))
    )
    for i in range(STORED_EVERY):
        below = F.col(f"level{i}")
        subtrees = subtrees.withColumn(f"level{i + 1}", F.when(F.col("height") > i, _parents(below)).otherwise(below))
    return subtrees


def _store(nodes: DataFrame, folder: str) -> int:
    """Write the nodes and every fifth level above them; returns the number of levels."""
    spark = nodes.sparkSession
    nodes.write.parquet(f"{folder}/0")
    most = spark.read.parquet(f"{folder}/0").agg(F.max("size")).first()[0] or 0
    levels = 1
    while most > 1:
        tops = _subtrees(spark.read.parquet(f"{folder}/{levels - 1}")).select(
            "tree",
            F.col("block").alias("place"),
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col(f"level{STORED_EVERY}")[0].alias("digest"),
        )
        tops.write.parquet(f"{folder}/{levels}")
        most, levels = -(-most // BLOCK), levels + 1
    return levels


def _proofs(spark: SparkSession, folder: str, levels: int, above: DataFrame) -> DataFrame:
    """``above`` holds the proof of each tree's own digest (``tree, top, proof``).
    Adds the proofs of all stored nodes below, level by level."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for i in reversed(range(levels)):
        if i == levels - 1:
            # One node a tree: its proof is the one from above.
            top = spark.read.parquet(f"{folder}/{i}")
            above = top.join(above, "tree").select(*top.columns, "top", "proof")
        else:
            above = _expanded(spark.read.parquet(f"{folder}/{i}"), above)
        if i:
            above = above.select("tree", F.col("place").alias("block"), "top", "proof")
    return above


def _expanded(level: DataFrame, above: DataFrame) -> DataFrame:
    carried = [c for c in level.columns if c == "record"]

    def siblings(node: Column, i: int) -> Column:
        at = F.floor(node["place"] % BLOCK / RUN**i).cast("int")
        before, nodes = at % RUN, F.col(f"level{i}")
        left = F.array_join(F.slice(nodes, at - before + 1, before), "")
        right = F.array_join(F.slice(nodes, at + 2, RUN - 1 - before), "")
        return F.struct(left.alias("left"), right.alias("right"))

    def proven(node: Column) -> Column:
        own = F.slice(F.array(*[siblings(node, i) for i in range(STORED_EVERY)]), F.lit(1), F.col("height"))
        return F.struct(node.alias("node"), F.concat(own, F.col("proof")).alias("proof"))

    subtrees = _subtrees(level, *carried).join(above, ["tree", "block"])
    nodes = subtrees.select("tree", "top", F.explode(F.transform("nodes", proven)).alias("found"))
    return nodes.select("tree", *[F.col(f"found.node.{c}").alias(c) for c in ["place", "digest", *carried]], "top", "found.proof")


def write_manifest(records: DataFrame, tree: str, key: str, leaf: str, folder: str) -> None:
    """Write the manifest of ``records`` to a new ``folder``.

    ``leaf`` names the column with each record's digest (see ``record_digest``).
    Trees are ordered by the text of ``tree``, records by ``key``. All columns are
    kept beside the leaves, so leave out long texts."""
    # A prefix tells a missing tree from one with an empty name and keeps the order.
    name = F.when(F.col(tree).isNull(), "").otherwise(F.concat(F.lit("="), F.col(tree).cast("string")))
    rows = records.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("record"))
    levels = _store(placed(rows, "tree", ["key", "digest"]).drop("key"), f"{folder}/records")
    tops = records.sparkSession.read.parquet(f"{folder}/records/{levels - 1}").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    _store(placed(tops, "tree", ["key"]).withColumn("record", F.struct("key")).drop("key"), f"{folder}/trees")


def _levels(spark: SparkSession, folder: str) -> int:
    """Stored levels of a part of the manifest; its size tells how many there are."""
    most = spark.read.parquet(f"{folder}/0").agg(F.max("size")).first()[0] or 0
    levels = 1
    while most > 1:
        most, levels = -(-most // BLOCK), levels + 1
    return levels


def inclusion_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the manifest in ``folder`` as ``record, leaf, subroot, root,
    proof``.

    ``record`` holds the record's columns, ``subroot`` is its tree's digest.
    ``proof`` lists, level by level up to the root, the digests to the left and to
    the right of the record's own branch."""
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    trees = _levels(spark, f"{folder}/trees")
    top = spark.read.parquet(f"{folder}/trees/{trees - 1}").select("tree", F.col("digest").alias("top"), nothing.alias("proof"))
    tops = _proofs(spark, f"{folder}/trees", trees, top)
    above = tops.select(F.col("record.key").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    found = _proofs(spark, f"{folder}/records", _levels(spark, f"{folder}/records"), above)
    return found.select("record", F.col("digest").alias("leaf"), "top.subroot", "top.root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest and its proof lead to. It equals the
    dataset's root only if the record is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the record up, left before right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)
