"""Merkle manifests: one digest for a dataset, and a proof for every row.

Every row is a leaf. Within a group, leaves are ordered by a key, and runs of
``fanout`` consecutive nodes are hashed together until one node is left, the
group's subroot. The subroots, ordered by group, form a tree of their own
whose top is the root. A proof lists what lies beside a row's node at every
level, so a single row can be checked against the root without the others.

Leaves are dealt to aligned parts of equal size, each a whole subtree. The
upper levels are found by a butterfly exchange: in round r, the parts whose
numbers differ only in digit r (base ``fanout``) swap the digests that they
have reached, and each hashes the common ancestor itself. After the last round
every part holds the subroot and its own upper proof, so nothing has to be
passed down again, and no task holds more than one part at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.llm.mixing import running_total
from placeweave.sources.tables import stored

PART = 4096  # leaves of a part, at most
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PROOF = "array<struct<before: string, after: string>>"
BESIDE_NOTHING = [("", "")]


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lower-case hex) of a row: each value as its UTF-8 byte count, a
    colon and its text, null as a hyphen, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def part_height(fanout: int) -> int:
    """Levels of the largest whole subtree that a part can hold."""
    height = 0
    while fanout ** (height + 1) <= PART:
        height += 1
    return height


def digest(nodes: Iterable[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def subtree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The node above all ``leaves`` and, per level below it, what lies before
    and after each node in its run."""
    level, beside = leaves, []
    while len(level) > 1:
        runs = [level[i : i + fanout] for i in range(0, len(level), fanout)]
        beside.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
        level = [digest(run) for run in runs]
    return level[0], beside


def _placed(leaves: DataFrame, fanout: int) -> DataFrame:
    """Number the ``leaves`` (tree, leaf, at, row) of each tree in order of
    ``at``, then of the digest, and deal them to parts."""
    order = ["at", "leaf", "copy"]  # copies of a row may fill many ranges
    fixed = stored(leaves.withColumn("copy", F.monotonically_increasing_id()), "leaves").withColumn("one", F.lit(1))
    place = F.col("place") - 1
    numbered = running_total(fixed, ["tree"], order, "one", "place").withColumn("place", place)
    return stored(numbered.select("tree", F.floor(F.col("place") / fanout ** part_height(fanout)).alias("part"), "place", "leaf", "row"), "places")


def _reached(placed: DataFrame, fanout: int) -> DataFrame:
    """The node above each part: alone, and lifted to the height of a full part."""
    height = part_height(fanout)

    def reach(rows: pa.Table) -> pa.Table:
        top, beside = subtree(rows.sort_by("place").column("leaf").to_pylist(), fanout)
        lifted = top
        for _ in range(height - len(beside)):
            lifted = digest([lifted])
        return pa.table({"tree": rows.column("tree")[:1], "part": rows.column("part")[:1], "alone": [top], "lifted": [lifted]})

    leaves = placed.select("tree", "part", "place", "leaf")
    return stored(leaves.groupBy("tree", "part").applyInArrow(reach, "tree string, part long, alone string, lifted string"), "parts")


def _exchange(parts: DataFrame, fanout: int, r: int) -> DataFrame:
    """Round ``r`` of the exchange between ``parts`` (tree, part, rounds, node,
    proof). Trees that need no more rounds stay as they are."""
    climbs, stride = F.col("rounds") > r, fanout**r
    digit = F.when(climbs, F.floor(F.col("part") / stride) % fanout).otherwise(0)
    partners = F.explode(F.sequence(F.lit(0), F.when(climbs, fanout - 1).otherwise(0)))
    sent = parts.withColumn("digit", digit.cast("int")).select("*", partners.alias("to"))
    partner = (F.col("part") + (F.col("to") - F.col("digit")) * stride).alias("part")
    met = sent.groupBy("tree", "rounds", partner).agg(
        F.array_sort(F.collect_list(F.struct("digit", "node"))).alias("run"),
        F.max_by(F.struct("digit", "proof"), F.col("to") == F.col("digit")).alias("own"),
    )

    def joined(chosen) -> Column:
        return F.array_join(F.transform(F.filter("run", chosen), lambda x: x["node"]), "")

    before, after = joined(lambda x: x["digit"] < F.col("own.digit")), joined(lambda x: x["digit"] > F.col("own.digit"))
    run = joined(lambda x: x["node"].isNotNull())
    return met.select(
        "tree", "part", "rounds",
        F.when(climbs & (run != ""), F.sha2(run, 256)).when(~climbs, F.col("run")[0]["node"]).alias("node"),
        F.when(climbs, F.concat("own.proof", F.array(F.struct(before.alias("before"), after.alias("after"))))).otherwise(F.col("own.proof")).alias("proof"),
    )


def _tops(placed: DataFrame, fanout: int) -> DataFrame:
    """Per part its tree's top ``node`` and the ``proof`` from the part up.

    The parts of a tree are filled up to a power of ``fanout``, so that each
    has a partner in every round. Those past the last leaf have no node of
    their own and stand in for the parts beside them."""
    reached = _reached(placed, fanout)
    most, rounds = reached.agg(F.max("part")).first()[0] or 0, 0
    while fanout**rounds <= most:
        rounds += 1
    needed = sum((F.when(F.col("last") >= fanout**r, 1).otherwise(0) for r in range(rounds)), F.lit(0))
    trees = reached.groupBy("tree").agg(F.max("part").alias("last")).select("tree", needed.alias("rounds"))
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.pow(F.lit(fanout), "rounds").cast("long") - 1))
    parts = trees.select("tree", "rounds", numbers.alias("part")).join(reached, ["tree", "part"], "left")
    node = F.when(F.col("rounds") == 0, F.col("alone")).otherwise(F.col("lifted"))
    parts = parts.select("tree", "part", "rounds", node.alias("node"), F.array().cast(PROOF).alias("proof"))
    for r in range(rounds):
        parts = _exchange(parts, fanout, r)
    return stored(parts, "tops")


def _proven(placed: DataFrame, tops: DataFrame, fanout: int) -> DataFrame:
    """Give each leaf its tree's ``node``, the ``root`` and its whole ``proof``."""
    height = part_height(fanout)

    def prove(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        beside, above = [], []
        if rows.num_rows:
            _, beside = subtree(rows.column("leaf").to_pylist(), fanout)
            above = [(s["before"], s["after"]) for s in top.column("proof")[0].as_py()]
            if top.column("rounds")[0].as_py():
                beside += [BESIDE_NOTHING] * (height - len(beside))
        steps = len(beside) + len(above)
        sides = np.empty((2, rows.num_rows, steps), dtype=object)
        at = np.arange(rows.num_rows)
        for level, texts in enumerate(beside):
            sides[:, :, level] = np.array(texts, dtype=object).T[:, at // fanout**level]
        for level, texts in enumerate(above, len(beside)):
            sides[:, :, level] = np.array(texts, dtype=object)[:, None]
        flat = pa.StructArray.from_arrays([pa.array(side.ravel(), pa.string()) for side in sides], fields=list(STEP))
        proof = pa.ListArray.from_arrays(np.arange(rows.num_rows + 1, dtype=np.int32) * steps, flat)
        return pa.table({
            "row": rows.column("row"), "leaf": rows.column("leaf"), "proof": proof,
            **{name: pa.array(top.column(name).to_pylist() * rows.num_rows, pa.string()) for name in ("node", "root")},
        })

    row = placed.schema["row"].dataType.simpleString()
    both = placed.groupBy("tree", "part").cogroup(tops.groupBy("tree", "part"))
    return both.applyInArrow(prove, f"row {row}, leaf string, proof {PROOF}, node string, root string")


def merkle_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang", keep: tuple[str, ...] = (), fanout: int = 2) -> DataFrame:
    """The manifest of ``docs`` over ``columns``.

    Returns ``key``, the columns to ``keep``, ``leaf``, ``subroot`` (of the
    row's group), ``root`` and ``proof``. A proof has one step per level: the
    digests before and after the row's node in its run, as one text each; both
    are empty for a node alone in its run. Nulls come first in the order of
    groups and keys. Rows that share a key are ordered by their digest, and
    equal rows are leaves of their own. An empty table has an empty manifest."""
    tree = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))
    leaves = docs.select(
        tree.alias("tree"), row_digest(*[F.col(c) for c in columns]).alias("leaf"), F.col(key).alias("at"), F.struct(key, *keep).alias("row")
    )
    placed = _placed(leaves, fanout)
    tops = _tops(placed, fanout)
    groups = tops.where("part = 0").select(F.lit("").alias("tree"), F.col("node").alias("leaf"), F.col("tree").alias("at"), F.struct("tree").alias("row"))
    placed_groups = _placed(groups, fanout)
    upper = _proven(placed_groups, _tops(placed_groups, fanout).withColumn("root", F.col("node")), fanout)
    upper = upper.select(F.col("row.tree").alias("tree"), "root", F.col("proof").alias("upper"))
    tops = tops.join(upper, "tree").select("tree", "part", "rounds", "node", "root", F.concat("proof", "upper").alias("proof"))
    proven = _proven(placed, tops, fanout)
    return proven.select("row.*", "leaf", F.col("node").alias("subroot"), "root", "proof")
