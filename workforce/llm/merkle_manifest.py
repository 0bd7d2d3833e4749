"""A Merkle tree over a dataset, with a proof for every record.

Each group of records has a tree of its own, whose roots form one more tree. A digest
travels to its parent as a message addressed by the parent's place in the order in which
nodes can be computed. Within a block of leaves the messages wait in a small queue, from
which the next node takes its children; what leaves a block is written to a table, which
Spark sorts for the next pass. A second sweep visits the nodes in reverse order and hands
each its part of the proof, from the root down to the records. No task holds more than
one block, however large a group is.

Digests are SHA-256 in lower-case hexadecimal digits, and a node's digest is that of its
children's digits, one after the other.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.partitioning import number_rows
from workforce.llm.scratch import stored

#: Children of a node.
FAN = 3
#: Stands for a node's own digest in a level of its proof.
OWN = "."


def record_digest(*values: Column) -> Column:
    """The digest of a record: of each value ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
                             for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.replace(level, F.lit(OWN), digest), 256))


def proof_siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's siblings to the root's children."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))


def _rise(width: int, most: int) -> int:
    """Levels that a block climbs in a tree with ``width`` nodes side by side, if a pass has ``most``."""
    levels = 0
    while width > 1 and levels < most:
        width, levels = -(-width // FAN), levels + 1
    return levels


def climb(digests: list[str], levels: int) -> tuple[str, list[tuple[int, int, int, list[str]]]]:
    """The digest above a block and its nodes ``last leaf, level, place, children``, in the order of their labels.

    A node's label is its last leaf, then its level, so children come before their parent
    and the queue never holds more than a few messages of each level.
    """
    nodes, queue, top = [], [], digests[0]

    def send(level: int, place: int, digest: str) -> None:
        last = min((place // FAN + 1) * FAN ** level, len(digests)) - 1
        heapq.heappush(queue, (last, level, place, digest))

    for leaf, digest in enumerate(digests):
        if levels:
            send(1, leaf, digest)
        while queue and queue[0][0] == leaf:
            last, level, place, _ = queue[0]
            children = []
            while queue and queue[0][:2] == (last, level):
                children.append(heapq.heappop(queue)[3])
            nodes.append((last, level, place // FAN, children))
            top = hashlib.sha256("".join(children).encode()).hexdigest()
            if level < levels:
                send(level + 1, place // FAN, top)
    return top, nodes


def descend(count: int, nodes: list[tuple[int, int, int, list[str]]], above: list[str]) -> list[list[str]]:
    """The proofs of a block's ``count`` leaves, given the proof of the digest above it."""
    if not nodes:
        return [above] * count
    proofs: list[list[str]] = [above] * count
    queue = [(-nodes[-1][0], -nodes[-1][1], above)]
    for last, level, place, children in reversed(nodes):
        _, _, proof = heapq.heappop(queue)
        for i in range(len(children)):
            own = ["".join([*children[:i], OWN, *children[i + 1:]]), *proof]
            child = place * FAN + i
            if level == 1:
                proofs[child] = own
            else:
                heapq.heappush(queue, (1 - min((child + 1) * FAN ** (level - 1), count), 1 - level, own))
    return proofs


def _passes(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The tables ``tree, width, place, digest`` between passes, from ``leaves`` to one row for each tree."""
    def up(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        width = block["width"][0].as_py()
        digest, _ = climb(block["digest"].to_pylist(), _rise(width, most))
        return pa.table({"tree": [key[0].as_py()], "width": [-(-width // FAN ** most)], "place": [key[1].as_py()],
                         "digest": [digest]})

    passes = [leaves]
    while passes[-1].filter("width > 1").limit(1).count():
        blocks = passes[-1].select("tree", "width", "place", "digest").groupBy(
            "tree", F.expr(f"place div {FAN ** most}"))
        passes.append(stored(blocks.applyInArrow(up, "tree string, width bigint, place bigint, digest string"), "digests"))
    return passes


def _proofs(passes: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The first table of ``passes`` with each row's ``proof`` and ``subroot``, from those of the trees' roots in ``above``."""
    for nodes in reversed(passes[:-1]):
        if nodes is not passes[0]:
            above = stored(_one_pass_down(nodes, above, most), "proofs").select("tree", "place", "proof", "subroot")
        else:
            return _one_pass_down(nodes, above, most)
    return passes[0].join(above.select("tree", "proof", "subroot"), "tree")


def _one_pass_down(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    def down(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digests = block["digest"].to_pylist()
        _, inner = climb(digests, _rise(block["width"][0].as_py(), most))
        proofs = descend(len(digests), inner, top["proof"][0].as_py())
        return (block.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
                .append_column("subroot", pa.array(np.full(len(digests), top["subroot"][0].as_py(), object), pa.string())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
    return (nodes.groupBy("tree", F.expr(f"place div {FAN ** most}"))
            .cogroup(above.groupBy("tree", "place"))
            .applyInArrow(down, f"{schema}, proof array<string>, subroot string"))


def merkle_proofs(records: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                  digest_col: str = "leaf", pass_levels: int = 8) -> DataFrame:
    """The rows of ``records``, all columns unchanged, with ``subroot, root, proof``.

    Records stand in their group by id, then digest; groups by name, a null one first. Up to
    three neighbours at a time become one digest until one is left, the group's ``subroot``;
    subroots become the ``root`` likewise. ``proof`` has one text for each level, from the record
    up: the digests that become one, with a dot for the record's own side; see :func:`fold_proof`
    and :func:`proof_siblings`. Ids may be null or repeat. Columns with the three new names are replaced.
    An empty table gives no rows. Whole rows are shuffled, so leave out texts. Each pass climbs
    ``pass_levels`` levels; a task holds the ``3 ** pass_levels`` nodes of one block at a time.
    """
    records = records.drop("subroot", "root", "proof")
    # An equals sign before each name, so that a null group gets a name of its own that sorts first.
    tree = F.when(F.col(group_col).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group_col).cast("string")))
    leaves = records.select(tree.alias("tree"), F.col(digest_col).alias("digest"), F.col(id_col).alias("id"),
                            F.struct("*").alias("record"))
    passes = _passes(number_rows(leaves, ["tree"], ["id", "digest"]).drop("id"), pass_levels)
    roots = passes[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    top = _passes(number_rows(roots, ["tree"], ["group"]), pass_levels)
    root = top[-1].first()
    above = top[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"))
    groups = _proofs(top, above, pass_levels).select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof",
                                        F.col("digest").alias("subroot"))
    found = _proofs(passes, stored(groups, "subroots"), pass_levels)
    return found.select("record.*", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "proof")
