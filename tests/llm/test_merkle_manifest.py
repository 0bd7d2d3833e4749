"""Merkle manifests against a tree built level by level."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from workforce.llm import merkle_manifest as mm


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(digests):
    found = [digests]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, place):
    found = []
    for level in tree[:-1]:
        start = place // 3 * 3
        found.append(level[start:place] + level[place + 1:start + 3])
        place //= 3
    return found


def expected(rows):
    """``(id, leaf): subroot, root, siblings`` of rows ``(id, group, leaf)``."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[g] = levels([r[2] for r in groups[g]])
    top = levels([trees[g][-1][0] for g in names])
    return {(r[0], r[2]): (trees[g][-1][0], top[-1][0], "".join(
        x for level in siblings(trees[g], i) + siblings(top, names.index(g)) for x in level))
        for g in names for i, r in enumerate(groups[g])}


def test_proofs_equal_a_tree_built_by_levels(spark):
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "ä": 10, "hot": 173, "z": 9, "zz": 28}
    rows = [(None if i == 5 else i * 7 % 1000, g, digest(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").repartition(5)
    table = table.withColumn("proof", F.lit("replaced")).withColumn("tree", F.lit("kept")).withColumn("place", F.lit(3))
    found = mm.merkle_proofs(table, pass_levels=2)  # several passes on few rows
    assert found.columns == ["doc_id", "source", "leaf", "tree", "place", "subroot", "root", "proof"]
    found = found.withColumn("siblings", mm.proof_siblings(F.col("proof"))).withColumn(
        "folded", mm.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.siblings) for r in found} == expected(rows)
    assert all(r.folded == r.root and r.tree == "kept" for r in found)


def test_changed_record_no_longer_folds_to_the_root(spark):
    rows = [(i, "s", digest(str(i))) for i in range(20)]
    found = mm.merkle_proofs(spark.createDataFrame(rows, "doc_id bigint, source string, leaf string"))
    folded = found.withColumn("folded", mm.fold_proof(F.sha2(F.lit("changed"), 256), F.col("proof")))
    assert folded.filter("folded = root").count() == 0


def test_lone_and_repeated_records(spark):
    one = spark.createDataFrame([(1, None, digest("x"))], "doc_id bigint, source string, leaf string")
    row = mm.merkle_proofs(one).first()
    assert (row.subroot, row.root, row.proof) == (digest("x"), digest("x"), [])
    found = mm.merkle_proofs(one.union(one)).collect()
    assert [r.root for r in found] == [digest(digest("x"), digest("x"))] * 2
    assert mm.merkle_proofs(one.limit(0)).count() == 0


def test_record_digest_tells_nulls_and_lengths_apart(spark):
    rows = [(1, None, "é"), (1, "-", "é"), (1, "", "é")]
    found = spark.createDataFrame(rows, "a int, b string, c string").select(
        mm.record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()
    assert [r[0] for r in found] == [digest("1:1-2:é"), digest("1:11:-2:é"), digest("1:10:2:é")]
