import hashlib

from pyspark.sql import functions as F

from touchline.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def records(spark, rows):
    # Columns named like those the manifest uses itself.
    table = spark.createDataFrame(rows, "id long, source string, place string, digest string")
    return table.withColumn("leaf", manifest.record_digest(F.col("id"), F.col("source"), F.col("place")))


def prove(spark, table, folder):
    manifest.write_manifest(table, "source", "id", "leaf", folder)
    return manifest.inclusion_proofs(spark, folder)


def test_roots_and_proofs_equal_a_tree_built_whole(spark, scratch):
    rows = [(i, f"of {size}", "x", None) for size in (1, 3, 4, 243, 244, 800) for i in range(size)]
    rows += [(1, None, None, None), (2, "", "é", None), (None, "z", "", None), (5, "z", "", None)]
    table = records(spark, rows)
    found = prove(spark, table.repartition(5), f"{scratch}/m").collect()
    assert len(found) == len(rows)

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(row[1], []).append(leaf(row))
    subroots = {tree: climb(leaves) for tree, leaves in trees.items()}
    root = climb([subroots[t] for t in sorted(trees, key=lambda t: (t is not None, t or ""))])
    for row in found:
        assert (row.leaf, row.subroot, row.root) == (leaf(tuple(row.record)[:3]), subroots[row.record.source], root)
        node = row.leaf
        for left, right in row.proof:
            node = digest(left + node + right)
        assert node == root


def test_a_changed_record_is_found(spark, scratch):
    table = records(spark, [(i, f"s{i % 3}", "text", None) for i in range(30)])
    delivered = F.when(F.col("id") == 7, manifest.record_digest(F.lit("other"))).otherwise(F.col("leaf"))
    proofs = prove(spark, table.withColumn("delivered", delivered), f"{scratch}/m")
    wrong = proofs.where(manifest.folded_root(F.col("record.delivered"), F.col("proof")) != F.col("root"))
    assert [r.record.id for r in wrong.collect()] == [7]


def test_repeated_rows_and_an_empty_dataset(spark, scratch):
    rows = [(1, "a", "x", None), (1, "a", "x", None), (1, "a", "y", None)]
    orders = {"forward": rows, "backward": rows[::-1]}
    roots = {r.root for name, order in orders.items() for r in prove(spark, records(spark, order), f"{scratch}/{name}").collect()}
    assert len(roots) == 1
    assert prove(spark, records(spark, []), f"{scratch}/none").count() == 0
