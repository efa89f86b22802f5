"""A manifest that proves what a dataset holds: hash trees with three children per node.

Every row is a leaf. Each group of rows (a source) has a tree of its own, and
the tops of these trees are the leaves of one more tree, whose top is the root
of the whole dataset. Whoever knows the root can check any row with its proof.

Proofs are made for whole partitions of neighbouring leaves at once. A partition
works out which nodes its proofs need but its own leaves don't give, each node
once, and fetches just those. The others it derives, and then writes out the
proof of every leaf.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from lodgekit.llm.numbering import numbered
from lodgekit.operators.materialize import materialize

FANOUT = 3
LEVELS_AT_ONCE = 7
PARTITION = FANOUT**LEVELS_AT_ONCE  # leaves that one call sees
TOP = "top"  # the tree over all groups; names of group trees start with "=" or are empty
NODE = "tree string, level int, number long, digest string"
PROOF = StructType().add("before", "string").add("after", "string")


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: every value as its length in bytes, a colon and its text, or `-` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: dict[int, str]) -> dict[int, str]:
    """The level above, for all runs of siblings in `nodes`."""
    runs: dict[int, list[str]] = {}
    for number in sorted(nodes):
        runs.setdefault(number // FANOUT, []).append(nodes[number])
    return {number: sha256("".join(run).encode()).hexdigest() for number, run in runs.items()}


def _climb(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """All nodes above one partition of a level, up to LEVELS_AT_ONCE levels or the top of the tree."""
    size, level = rows.column("group_size")[0].as_py(), rows.column("level")[0].as_py()
    nodes, found = dict(zip(rows.column("number").to_pylist(), rows.column("digest").to_pylist())), []
    for step in range(1, LEVELS_AT_ONCE + 1):
        if size == 1:
            break
        nodes, size = _parents(nodes), -(-size // FANOUT)
        found += [(key[0].as_py(), level + step, number, digest, size) for number, digest in nodes.items()]
    columns = list(zip(*found)) or [[]] * 5
    return pa.table({"tree": pa.array(columns[0], pa.string()), "level": pa.array(columns[1], pa.int32()), "number": pa.array(columns[2], pa.int64()), "digest": pa.array(columns[3], pa.string()), "group_size": pa.array(columns[4], pa.int64())})


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """(tree, level, number, digest, group_size) of all nodes; `leaves` hold (tree, number, digest, group_size).

    `group_size` counts the nodes on the node's level of its tree, so the top has 1.
    """
    levels = [leaves.select("tree", F.lit(0).alias("level"), "number", "digest", "group_size")]
    width = leaves.agg(F.max("group_size")).first()[0] or 0
    base = levels[0]
    while width > 1:
        above = materialize(base.groupBy("tree", F.floor(F.col("number") / PARTITION)).applyInArrow(_climb, f"{NODE}, group_size long"))
        levels.append(above)
        width = -(-width // PARTITION)
        base = above.where((F.col("level") == LEVELS_AT_ONCE * (len(levels) - 1)) & (F.col("group_size") > 1))
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    return nodes


def _missing(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Coordinates of the nodes that the proofs of one partition need and its leaves don't give."""
    size, known = rows.column("group_size")[0].as_py(), set(rows.column("number").to_pylist())
    level, wanted = 0, []
    while size > 1:
        runs = {number // FANOUT for number in known}
        wanted += [(level, n) for run in runs for n in range(run * FANOUT, min(run * FANOUT + FANOUT, size)) if n not in known]
        known, size, level = runs, -(-size // FANOUT), level + 1
    columns = list(zip(*wanted)) or [[], []]
    tree, part = (pa.array([k.as_py()] * len(wanted), t) for k, t in zip(key, (pa.string(), pa.int64())))
    return pa.table({"tree": tree, "part": part, "level": pa.array(columns[0], pa.int32()), "number": pa.array(columns[1], pa.int64())})


def _expand(key: tuple[pa.Scalar, ...], leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The leaves of one partition, each with its proof."""
    numbers = leaves.column("number").to_pylist()
    size = leaves.column("group_size")[0].as_py() if numbers else 0
    given: dict[int, dict[int, str]] = {}
    for level, number, digest in zip(*(fetched.column(c).to_pylist() for c in ("level", "number", "digest"))):
        given.setdefault(level, {})[number] = digest
    nodes, steps, level = dict(zip(numbers, leaves.column("digest").to_pylist())), [], 0
    while size > 1:
        nodes |= given.get(level, {})
        steps.append({n: _siblings(nodes, n) for n in nodes})
        nodes, size, level = _parents(nodes), -(-size // FANOUT), level + 1
    proofs = []
    for number in numbers:
        proof = []
        for step in steps:
            proof.append(step[number])
            number //= FANOUT
        proofs.append(proof)
    shape = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return leaves.append_column("proof", pa.array(proofs, shape))


def _siblings(nodes: dict[int, str], number: int) -> dict[str, str]:
    first = number // FANOUT * FANOUT
    run = [(n, nodes[n]) for n in range(first, first + FANOUT) if n in nodes]
    return {"before": "".join(d for n, d in run if n < number), "after": "".join(d for n, d in run if n > number)}


def multiproof(asked: DataFrame, nodes: DataFrame) -> DataFrame:
    """`asked` with a column `proof`; its rows are leaves and hold (tree, number, digest, group_size).

    A proof has one entry for each level up to the top of the tree, with the
    digests of the node's siblings before and after it, written one after the other.
    """
    parts = asked.withColumn("part", F.floor(F.col("number") / PARTITION))
    wanted = parts.select("tree", "part", "number", "group_size").groupBy("tree", "part").applyInArrow(_missing, "tree string, part long, level int, number long")
    fetched = wanted.join(nodes.select("tree", "level", "number", "digest"), ["tree", "level", "number"])
    schema = StructType([*parts.schema, StructField("proof", ArrayType(PROOF))])
    return parts.groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part")).applyInArrow(_expand, schema).drop("part")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def prove_rows(rows: DataFrame, row_id: str, group: str, digest: str) -> DataFrame:
    """`rows` with `subroot`, `root` and `proof` (from the leaf through the subroot to the root).

    Leaves of a group ascend by `row_id`, those with equal ids by digest. Null is
    a group of its own and comes first; groups are ordered by the bytes of their
    names. The only row of a group is that group's subroot. Columns that are
    already called like the three new ones are replaced. An empty table has no
    root and gives no rows. Texts never leave the task that hashes them, so their
    length doesn't matter.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = rows.select(F.struct(*rows.columns).alias("row"), tree.alias("tree"), F.col(row_id).alias("id"), F.col(digest).alias("digest"))
    leaves = materialize(numbered(named, ["tree"], ["id", "digest"]))
    plain = leaves.select("tree", "number", "digest", "group_size")
    nodes = tree_nodes(plain)
    tops = nodes.where("group_size = 1").select(F.col("tree").alias("name"), "digest")
    subroots = materialize(numbered(tops, [], ["name"]).withColumn("tree", F.lit(TOP)))
    upper = tree_nodes(subroots.select("tree", "number", "digest", "group_size"))
    root = upper.where("group_size = 1").select(F.col("digest").alias("root"))
    above = materialize(multiproof(subroots, upper).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("upper")))
    known = root.first()
    joined = multiproof(leaves, nodes).join(above, "tree")
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return joined.select(*kept, "subroot", F.lit(known[0] if known else None).cast("string").alias("root"), F.concat("proof", "upper").alias("proof"))


def run_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prove every document, and check that documents whose line breaks were deleted no longer fit the root."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars"]
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    changed = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", leaf_digest(*fields, "text").alias("leaf"), leaf_digest(*fields, changed).alias("found"))
    proven = prove_rows(rows, "doc_id", "source", "leaf")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    checked = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded("found", "proof").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
