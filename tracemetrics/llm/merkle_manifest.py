"""Merkle manifest of a dataset: a digest for every row, and proof that it belongs to the root.

Rows are leaves of a tree for each source, and the sources' roots are leaves of
one tree above them. A node's rank is written in digits of the tree's fan-out.
Within blocks of bounded size the digits are grouped away one after another,
each time nesting the nodes below in a struct with their digest. Blocks are
the nodes of the next, much smaller round. On the way back, exploding the nested
structs gives every node the digests beside its path; rows are never joined
with digests, only whole blocks with the path above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.ranking import ranked
from tracemetrics.llm.tables import written

FAN_OUT = 3
#: Digits grouped away in one round: a block holds up to FAN_OUT ** DIGITS nodes.
DIGITS = 5
_STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` where it is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's for the true leaf only."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _nested(nodes: DataFrame, digits: int) -> DataFrame:
    """Blocks (tree, block, total, node) of nodes (tree, rank, total, node); ``total`` counts the tree's nodes.

    Levels on which the tree is down to one node add nothing to its digest.
    """
    digit = [F.expr(f"rank div {FAN_OUT ** k} % {FAN_OUT}").alias(f"digit_{k}") for k in range(digits)]
    rows = nodes.select("tree", F.expr(f"rank div {FAN_OUT ** digits}").alias("block"), "total", *digit, "node").repartition("tree", "block")
    for level in range(digits):
        key = ["tree", "block", "total", *(f"digit_{k}" for k in range(level + 1, digits))]
        rows = rows.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct(f"digit_{level}", "node")))["node"].alias("below"))
        hashed = F.when(F.col("total") > FAN_OUT ** level, digest(F.array_join("below.digest", ""))).otherwise(F.col("below")[0]["digest"])
        rows = rows.select(*key, F.struct(hashed.alias("digest"), "below").alias("node"))
    return rows


def _rounds(nodes: DataFrame, digits: int) -> list[DataFrame]:
    """Written blocks of each round, until every tree is one block."""
    most, rounds = nodes.agg(F.max("total")).first()[0] or 0, []
    while True:
        rounds.append(written(_nested(nodes, digits), "blocks"))
        if most <= FAN_OUT ** digits:
            return rounds
        most = -(-most // FAN_OUT ** digits)
        nodes = rounds[-1].select("tree", F.col("block").alias("rank"), F.expr(f"(total - 1) div {FAN_OUT ** digits} + 1").alias("total"),
                                  F.struct("node.digest").alias("node"))


def _opened(rounds: list[DataFrame], above: DataFrame, digits: int) -> DataFrame:
    """Nodes of the first round with the columns of ``above`` (tree, proof, ...), whose proofs grow by the path below."""
    extra = [c for c in above.columns if c not in ("tree", "proof")]
    nodes = above.withColumn("rank", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        nodes = blocks.withColumnRenamed("block", "rank").join(nodes.select("tree", "rank", "proof", *extra), ["tree", "rank"])
        for level in reversed(range(digits)):
            nodes = nodes.select("tree", "total", "rank", "proof", *extra, F.col("node.below.digest").alias("beside"), F.posexplode("node.below").alias("digit", "node"))
            side = lambda start, length: F.array_join(F.slice("beside", start, length), "")
            step = F.array(F.struct(side(F.lit(1), F.col("digit")).alias("before"), side(F.col("digit") + 2, F.lit(FAN_OUT)).alias("after")))
            proof = F.when(F.col("total") > FAN_OUT ** level, F.concat(step, "proof")).otherwise(F.col("proof"))
            nodes = nodes.select("tree", "total", (F.col("rank") * FAN_OUT + F.col("digit")).alias("rank"), proof.alias("proof"), *extra, "node")
    return nodes


def merkle_manifest(rows: DataFrame, leaf: Column, tree_col: str = "source", id_col: str = "doc_id", keep: dict[str, Column] | None = None,
                    digits: int = DIGITS) -> DataFrame:
    """A row per row: ``id_col``, the columns of ``keep``, leaf, subroot, root and proof.

    ``leaf`` is the digest of a row, see ``row_digest``. Within a value of
    ``tree_col`` leaves rise by id; every FAN_OUT consecutive nodes become the
    digest of their digests, until one is left, the subroot. Subroots, ordered by
    ``tree_col``, give the root in the same way. proof lists the digests before and
    after the node on each level, from the leaf to the root.

    A null in ``tree_col`` is a source of its own and comes first, as do null ids.
    Rows with equal ids are ordered by their leaves; repeated rows are leaves of
    their own. An empty table gives an empty table. Other columns do no harm.
    """
    keep = keep or {}
    source = F.col(tree_col).cast("string")
    leaves = written(rows.select(F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("tree"), F.col(id_col).alias("id"),
                                 leaf.alias("leaf"), F.struct(F.lit(0).alias("_"), *(c.alias(name) for name, c in keep.items())).alias("kept")), "leaves")
    nodes = ranked(leaves, "tree", "id", "leaf").select("tree", "rank", F.col("group_rows").alias("total"), F.struct(F.col("leaf").alias("digest"), "id", "kept").alias("node"))
    lower = _rounds(nodes, digits)
    subroots = lower[-1].select(F.lit("").alias("all"), "tree", F.col("node.digest").alias("subroot"))
    upper = _rounds(ranked(subroots, "all", "tree").select(F.col("all").alias("tree"), "rank", F.col("group_rows").alias("total"),
                                                           F.struct(F.col("subroot").alias("digest"), F.col("tree").alias("name")).alias("node")), digits)
    top = upper[-1].select("tree", F.col("node.digest").alias("root"), F.array().cast(f"array<{_STEP}>").alias("proof"))
    trees = _opened(upper, top, digits).select(F.col("node.name").alias("tree"), "proof", F.col("node.digest").alias("subroot"), "root")
    return _opened(lower, trees, digits).select(F.col("node.id").alias(id_col), *(F.col("node.kept")[name].alias(name) for name in keep),
                                                F.col("node.digest").alias("leaf"), "subroot", "root", "proof")


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, in their order."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))
