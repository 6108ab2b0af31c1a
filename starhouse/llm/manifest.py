"""Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

Rows are leaves of one tree for each group, ordered by id, and the groups' roots are leaves of the
tree above. ``FANOUT`` neighbours make one node. A leaf's rank in its group, written in base
``FANOUT``, is its path through the tree: grouping the digits away one by one, the last one first,
nests each node's children in a struct. That is done within blocks of ``FANOUT ** DIGITS``
neighbours, so that no row grows with the data. The blocks' roots are the leaves of the next
round, until each group has one node left.

Proofs come out the other way round: a transform adds a child's siblings to the path of its
parent, an explode makes the children rows, and so on down to the leaves. No joins are needed. A
block gets the path above it by being grouped with that one row.

Texts are hashed where they are read. Only digests and ids are shuffled, sorted and nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import ensure_checkpoint_dir

FANOUT = 3
DIGITS = 6
BLOCK = FANOUT**DIGITS
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256, in lower-case hex digits, of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values. Each is written with its length, so no two rows are written alike."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts))


def document_digest(text: Column | None = None) -> Column:
    """Leaf digest of a row of documents; ``text`` stands in for its text."""
    return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col("text") if text is None else text)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all of a proof's siblings, from the leaf to the root, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 in each ``part``, and ``size``, the number of its rows; ``order`` begins with ``part``.

    Rows are sorted over all tasks and stored. Ranks then follow from how many rows of each part
    lie in the sorted partitions before, a table of one row for each partition and part in it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.orderBy(*(F.col(c).asc_nulls_first() for c in order)).checkpoint()
    placed = ordered.select("*", F.spark_partition_id().alias("_partition"), F.monotonically_increasing_id().alias("_place"))
    counts = placed.groupBy("part", "_partition").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy("part").orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("part").alias("_part"), F.col("_partition").alias("_in"), (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"), F.sum("_n").over(Window.partitionBy("part")).alias("size")
    )
    known = placed.join(starts, (F.col("_partition") == F.col("_in")) & F.col("part").eqNullSafe(F.col("_part")))
    return known.select(*rows.columns, (F.col("_start") + F.col("_place")).alias("rank"), "size")


def nested_blocks(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Nest ``nodes`` (part, rank, size, node and the columns ``kept``) into one row for each block.

    Returns part, block, size, and ``tree``: a struct of the block's root and its children, these
    with their own children, and so on. A node without neighbours in its part is hashed no more.
    """
    digits = [F.floor(F.col("rank") / FANOUT**i).cast("long") % FANOUT for i in range(DIGITS)]
    rows = nodes.select("part", F.floor(F.col("rank") / BLOCK).alias("block"), "size", *(d.alias(f"digit{i}") for i, d in enumerate(digits)), F.struct("node", *kept).alias("tree"))
    # All groupings below keep these two keys, so this is their only shuffle.
    rows = rows.repartition("part", "block")
    for i in range(DIGITS):
        keys = ["part", "block", "size", *(f"digit{k}" for k in range(i + 1, DIGITS))]
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(f"digit{i}").alias("digit"), "tree"))).alias("run"))
        joined = joined_nodes(F.col("run.tree"))
        node = F.when(F.col("size") > FANOUT**i, digest(joined)).otherwise(joined)
        rows = rows.select(*keys, F.struct(node.alias("node"), F.col("run.tree").alias("children")).alias("tree"))
    return rows


def joined_nodes(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda child: child["node"]), "")


def unnested(blocks: DataFrame, kept: list[str], above: list[str]) -> DataFrame:
    """The nodes that ``nested_blocks`` nested: part, rank, node, ``path`` and the columns ``kept`` and ``above``.

    The blocks come with the path and the columns ``above`` that their nodes have in common.
    """
    rows = blocks.withColumn("rank", F.col("block"))
    for i in reversed(range(DIGITS)):
        children = F.col("tree.children")
        steps = F.transform(children, lambda child, at: F.struct(
            child.alias("tree"),
            at.alias("digit"),
            joined_nodes(F.slice(children, F.lit(1), at)).alias("before"),
            joined_nodes(F.slice(children, at + 2, F.lit(FANOUT))).alias("after"),
        ))
        rows = rows.select("part", "size", *above, "path", "rank", F.explode(steps).alias("child"))
        path = F.when(F.col("size") > FANOUT**i, F.concat(F.array(F.struct("child.before", "child.after")), "path")).otherwise(F.col("path"))
        rows = rows.select("part", "size", *above, path.alias("path"), (F.col("rank") * FANOUT + F.col("child.digit")).alias("rank"), "child.tree")
    return rows.select("part", "rank", "path", *above, "tree.node", *(f"tree.{name}" for name in kept))


def rolled_up(nodes: DataFrame, kept: list[str]) -> list[DataFrame]:
    """The blocks of every round, from the leaves up, until each part has one block."""
    rounds = [nested_blocks(nodes, kept).checkpoint()]
    while rounds[-1].where(F.col("size") > BLOCK).head(1):
        upper = rounds[-1].select("part", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "tree.node")
        rounds.append(nested_blocks(upper, []).checkpoint())
    return rounds


def led_down(rounds: list[DataFrame], tops: DataFrame, kept: list[str], above: list[str]) -> DataFrame:
    """The leaves of ``rolled_up`` with their paths; ``tops`` has part, path and the columns ``above``."""
    found = tops.withColumn("rank", F.lit(0).cast("long"))
    for i, blocks in reversed(list(enumerate(rounds))):
        paths = found.select("part", F.col("rank").alias("block"), "path", *above)
        both = blocks.unionByName(paths, allowMissingColumns=True).groupBy("part", "block")
        whole = both.agg(*(F.first(name, ignorenulls=True).alias(name) for name in ["size", "tree", "path", *above]))
        found = unnested(whole, [] if i else kept, above)
    return found


def build_manifest(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns ``keep``, leaf, subroot, root and proof of each row of ``documents``.

    Rows are ordered by doc_id within their source, null first; rows with one doc_id are ordered by
    their digests, so equal rows may stand for each other. Null sources are a source of their own,
    null values and empty texts are told apart, and columns other than those of documents and
    ``keep`` don't count. A proof lists, from the leaf to the root, the digests before and after
    each node in its run, joined. An empty table gives an empty manifest.
    """
    own = {name: f"kept{i}" for i, name in enumerate(keep)}
    kept = ["doc_id", *own.values()]
    leaves = documents.select(F.col("source").cast("string").alias("part"), "doc_id", document_digest().alias("node"), *(F.col(name).alias(own[name]) for name in keep))
    rounds = rolled_up(numbered(leaves, ["part", "doc_id", "node"]), kept)
    roots = rounds[-1].select(F.lit(0).alias("part"), F.col("part").alias("source"), "tree.node")
    upper = rolled_up(numbered(roots, ["part", "source"]), ["source"])
    top = upper[-1].select("part", F.array().cast(STEPS).alias("path"), F.col("tree.node").alias("root"))
    sources = led_down(upper, top, ["source"], ["root"])
    found = led_down(rounds, sources.select(F.col("source").alias("part"), "path", F.col("node").alias("subroot"), "root"), kept, ["subroot", "root"])
    return found.select("doc_id", *(F.col(alias).alias(name) for name, alias in own.items()), F.col("node").alias("leaf"), "subroot", "root", F.col("path").alias("proof"))


def check_received(manifest: DataFrame, received: str = "received") -> DataFrame:
    """Whether the received copy of each row, given by its leaf digest, belongs under the manifest's root."""
    folded = manifest.withColumn("folded_root", fold_proof(F.col(received), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
