"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves.  Within each group they stand in order, and runs of
neighbouring nodes are hashed into a parent until one node, the subroot, is
left; the subroots form a tree of the same kind up to the root.

A task builds some levels of a tree at once, for one block of neighbouring
nodes, so a group of any size takes few rounds and no task sees a whole group.
Going down again, each parent keeps a copy of its hash state from before each
child.  To check a row against the root, folding resumes the state before the
row's place, adds the row's digest and the siblings to its right, and goes on
with the result one level up; nothing to its left is hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskware.llm.tables import prepare_workers, stored

# Children of a node, and levels that one task builds at once.
CHILDREN, LEVELS = 3, 7
NODE = "tree string, place long, total long, digest string"
PATH = "tree string, place long, lefts array<string>, rights array<string>, subroot string"


class Parent:
    """A node that can be hashed anew with one child replaced."""

    def __init__(self, children: Sequence[bytes]):
        self.children = children
        self.states = []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def siblings(self, slot: int) -> tuple[bytes, bytes]:
        return b"".join(self.children[:slot]), b"".join(self.children[slot + 1:])

    def folded(self, slot: int, replacement: bytes) -> bytes:
        state = self.states[slot].copy()
        state.update(replacement)
        for child in self.children[slot + 1:]:
            state.update(child)
        return state.hexdigest().encode()


def built(nodes: Sequence[bytes], levels: int | None) -> list[list[Parent]]:
    """Levels of parents above neighbouring nodes; without ``levels`` up to a single node."""
    out: list[list[Parent]] = []
    while len(nodes) > 1 if levels is None else len(out) < levels:
        out.append([Parent(nodes[i:i + CHILDREN]) for i in range(0, len(nodes), CHILDREN)])
        nodes = [p.digest for p in out[-1]]
    return out


def _block(nodes: pd.DataFrame, levels: int) -> tuple[pd.DataFrame, list[list[Parent]]]:
    nodes = nodes.sort_values("place")
    higher = nodes["total"].iloc[0] > CHILDREN ** levels
    return nodes, built([d.encode() for d in nodes["digest"]], levels if higher else None)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their ``place`` in their tree by ``order``, from 0 without gaps, and the tree's ``total``.

    Rows are dealt out by ranges, so a large tree is numbered by many tasks.
    """
    ranged = stored(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "manifest-ranges")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("tree", "range").count().select(
        "tree", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.sum("count").over(tree).alias("total"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order))
    return stored(ranged.withColumn("within", within).join(counts, ["tree", "range"]).withColumn(
        "place", F.col("before") + F.col("within") - 1).drop("range", "within", "before"), "manifest-leaves")


def _in_blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.floor(F.col("place") / CHILDREN ** levels)).groupBy("tree", "block")


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes of every round, from the leaves to one node for each tree."""
    def above(nodes: pd.DataFrame) -> pd.DataFrame:
        first = nodes.iloc[0]
        nodes, parents = _block(nodes, levels)
        top = parents[-1][0].digest.decode() if parents else nodes["digest"].iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]],
                             "total": [-(-first["total"] // CHILDREN ** levels)], "digest": [top]})

    rounds = [leaves.select("tree", "place", "total", "digest")]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        rounds.append(stored(_in_blocks(rounds[-1], levels).applyInPandas(above, NODE), "manifest-nodes"))
    return rounds


def _beside(parents: list[list[Parent]], at: int) -> tuple[list[str], list[str]]:
    """The siblings to the left and to the right of a block's node, one text for each level."""
    lefts, rights = [], []
    for level in parents:
        left, right = level[at // CHILDREN].siblings(at % CHILDREN)
        lefts.append(left.decode())
        rights.append(right.decode())
        at //= CHILDREN
    return lefts, rights


def _paths(rounds: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """What stands beside the way up from each node of the first round, given it for the last round."""
    def below(nodes: pd.DataFrame, path: pd.DataFrame) -> pd.DataFrame:
        nodes, parents = _block(nodes, levels)
        up = path.iloc[0]
        beside = [_beside(parents, i) for i in range(len(nodes))]
        return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "lefts": [[*b[0], *up["lefts"]] for b in beside],
                             "rights": [[*b[1], *up["rights"]] for b in beside], "subroot": up["subroot"]})

    for nodes in rounds[-2::-1]:
        top = stored(_in_blocks(nodes, levels).cogroup(_by_block(top)).applyInPandas(below, PATH), "manifest-paths")
    return top


def _by_block(paths: DataFrame):
    """Paths of nodes, for the blocks of nodes right below them."""
    return paths.withColumnRenamed("place", "block").groupBy("tree", "block")


def _checked(nodes: pd.DataFrame, path: pd.DataFrame, root: str, levels: int) -> pd.DataFrame:
    """Each leaf's proof, and the root that its claimed digest folds to."""
    nodes, parents = _block(nodes, levels)
    up = path.iloc[0]
    # Above the block all leaves share their way, and the hash states on it.
    resumed = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(up["lefts"], up["rights"])]
    higher = "".join(left + right for left, right in zip(up["lefts"], up["rights"])).encode()
    proofs, roots = [], []
    for i, claimed in enumerate(nodes["claimed"]):
        proof, node, at = hashlib.sha256(), claimed.encode(), i
        for level in parents:
            parent, slot = level[at // CHILDREN], at % CHILDREN
            for siblings in parent.siblings(slot):
                proof.update(siblings)
            node = parent.folded(slot, node)
            at //= CHILDREN
        proof.update(higher)
        for before, right in resumed:
            state = before.copy()
            state.update(node)
            state.update(right)
            node = state.hexdigest().encode()
        proofs.append(proof.hexdigest())
        roots.append(node.decode())
    return pd.DataFrame({"id": nodes["id"], "leaf": nodes["digest"], "subroot": up["subroot"], "root": root,
                         "proof_sha256": proofs, "folded_root": roots})


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or a dash when NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(docs: DataFrame, fields: Sequence[str], key: str = "doc_id", group: str = "source",
             claims: Mapping[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """The digests of every row of ``docs``, and whether the rows as claimed lead to the root.

    Leaves hash ``fields`` and stand by ``key`` within ``group``; NULL comes
    first, repeated keys stand by digest.  ``claims`` gives what some fields
    are said to hold, by default what they hold.  Columns: the key, ``leaf``,
    ``subroot`` (of the row's group), ``root``, ``proof_sha256`` (digest of
    the siblings on the way from the leaf to the root), ``folded_root`` (from
    the claimed row and those siblings) and ``verified`` (whether it is the
    root).  An empty table has no root and gives no rows.  ``levels`` is how
    many levels of a tree a task builds at once, which changes no result.
    """
    prepare_workers(docs.sparkSession)
    said = {f: F.col(f"`{f}`") for f in fields} | dict(claims or {})
    # NULL stands before every text, the empty one too.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(f"`{group}`").cast("string")), F.lit("0"))
    leaves = _numbered(docs.select(tree.alias("tree"), F.col(f"`{key}`").alias("id"),
                                   leaf_digest([F.col(f"`{f}`") for f in fields]).alias("digest"),
                                   leaf_digest([said[f] for f in fields]).alias("claimed")), ["id", "digest"])
    rounds = _rounds(leaves, levels)
    subroots = _numbered(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), ["id"])
    upper = _rounds(subroots, levels)
    top = upper[-1].first()
    root = top.digest if top else ""

    nothing = F.array().cast("array<string>")
    above = _paths(upper, upper[-1].select("tree", "place", nothing.alias("lefts"), nothing.alias("rights"),
                                           F.lit("").alias("subroot")), levels)
    trees = above.select("place", "lefts", "rights").join(subroots, "place").select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights", F.col("digest").alias("subroot"))
    id_type = leaves.schema["id"].dataType.simpleString()
    result = _in_blocks(leaves, levels).cogroup(_by_block(_paths(rounds[1:] or rounds, trees, levels))).applyInPandas(
        lambda nodes, path: _checked(nodes, path, root, levels),
        f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return result.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", key)
