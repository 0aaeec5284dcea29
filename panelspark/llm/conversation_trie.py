"""The prefix tree of a table of conversations: which conversations begin alike, and what sharing that would save.

A node stands for a sequence of first turns; its members are the conversations that
begin with it.  Sequences are told apart by 128 bits: the XOR of one hash per turn that
also covers the turn's position.

Totals over whole subtrees come from parallel tree contraction.  A round rakes all
leaves, adding their values to their parents, and then compresses every chain of nodes
with one child into the node at its end; the links of a chain are doubled, so a chain
of any length takes a logarithmic number of joins.  After a few rounds only the root is
left, and the compressed chains are expanded again from the last round to the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.sources.store import written

PART = 4096  # turn numbers that are ordered in one task; longer conversations are put together from such parts
IDS_AT_ONCE = 10_000  # range of conversation ids whose list is written in one piece


def numbered(turns: DataFrame, ties: list[str], id_column: str = "conv_id", turn_column: str = "turn", name: str = "position") -> DataFrame:
    """Add each turn's position in its conversation, from 1: by turn number (null first), then by the columns ``ties``.

    A conversation is cut into parts by turn number, so a very long one isn't ordered in one task.
    """
    keys = [id_column, "_part"]
    cut = turns.withColumn("_part", F.coalesce(F.floor(F.col(turn_column) / PART), F.lit(-(1 << 62))))
    earlier = Window.partitionBy(id_column).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.groupBy(keys).agg(F.count("*").alias("_n")).select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy(keys).orderBy(F.col(turn_column).asc_nulls_first(), *ties)
    return cut.join(before, keys).withColumn(name, F.col("_before") + F.row_number().over(order)).drop("_part", "_before")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per conversation and depth: ``node``, the hash of the turns so far, and ``parent``, that of all but the last."""
    marks = [F.xxhash64(F.lit(seed), "depth", "_role_text").alias(f"_mark{seed}") for seed in (1, 2)]
    marked = written(turns.select("conv_id", "depth", "bytes", *marks, F.floor(F.col("depth") / PART).alias("_part")))
    parts = marked.groupBy("conv_id", "_part").agg(*[F.bit_xor(f"_mark{s}").alias(f"_sum{s}") for s in (1, 2)])
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "_part", *[F.coalesce(F.bit_xor(f"_sum{s}").over(earlier), F.lit(0)).alias(f"_before{s}") for s in (1, 2)])
    so_far = Window.partitionBy("conv_id", "_part").orderBy("depth")
    sums = marked.join(parts, ["conv_id", "_part"]).select(
        "*", *[F.bit_xor(f"_mark{s}").over(so_far).bitwiseXOR(F.col(f"_before{s}")).alias(f"_sum{s}") for s in (1, 2)]
    )
    return sums.select(
        "conv_id",
        "depth",
        "bytes",
        F.struct(F.col("_sum1").alias("a"), F.col("_sum2").alias("b")).alias("node"),
        F.struct(*[F.col(f"_sum{s}").bitwiseXOR(F.col(f"_mark{s}")).alias(n) for s, n in ((1, "a"), (2, "b"))]).alias("parent"),
    )


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Per ``node`` of a tree the sums of ``values`` over its subtree, itself included.

    ``nodes`` holds ``node``, ``parent`` (null for the root) and the values.
    """
    # Nodes compressed into the edge between a node and its parent leave their values on it.
    edges = [f"_edge_{v}" for v in values]
    live = written(nodes.select("node", "parent", *values, *[F.lit(0).cast("bigint").alias(e) for e in edges]))
    rounds = []
    while not live.isEmpty():
        inner = live.where("parent is not null").select(F.col("parent").alias("node")).distinct()
        leaves = live.join(inner, "node", "left_anti")
        gains = leaves.groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.col(v) + F.col(e)).alias(f"_gain_{v}") for v, e in zip(values, edges, strict=True)]
        )
        grown = [(F.col(v) + F.coalesce(F.col(f"_gain_{v}"), F.lit(0))).alias(v) for v in values]
        rest = written(live.join(inner, "node", "left_semi").join(gains, "node", "left").select("node", "parent", *grown, *edges))
        chains = _chains(rest, values, edges)
        rounds.append((leaves, chains))
        live = rest if chains is None else written(_without_chains(rest, chains, values, edges))
    known: list[DataFrame] = []
    for leaves, chains in reversed(rounds):
        if chains is not None:
            ends = reduce(DataFrame.union, known).toDF("end", *[f"_end_{v}" for v in values])
            known.append(written(chains.join(ends, "end").select("node", *[(F.col(v) + F.col(f"_end_{v}")).alias(v) for v in values])))
        known.append(leaves.select("node", *values))
    return reduce(DataFrame.union, known) if known else nodes.select("node", *values)


def _chains(live: DataFrame, values: list[str], edges: list[str]) -> DataFrame | None:
    """Nodes with one child, the root aside: the first node below with none or several (``end``) and the values up to it."""
    below = live.where("parent is not null")
    counted = below.join(below.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("_children")), "node", "left")
    only = counted.groupBy("parent").agg(F.count("*").alias("_n"), F.min(F.struct("node", F.coalesce(F.col("_children") == 1, F.lit(False)).alias("more"), *edges)).alias("_child"))
    only = only.where("_n = 1").select(F.col("parent").alias("node"), "_child")
    sums = [(F.col(v) + F.col(f"_child.{e}")).alias(v) for v, e in zip(values, edges, strict=True)]
    links = written(
        below.join(only, "node").select("node", "parent", *edges, *sums, F.col("_child.node").alias("end"), F.lit(1).cast("bigint").alias("length"), "_child.more")
    )
    if links.isEmpty():
        return None
    while not (going := links.where("more")).isEmpty():
        after = links.select(F.col("node").alias("end"), *[F.col(c).alias(f"_next_{c}") for c in [*values, "end", "length", "more"]])
        sums = [(F.col(c) + F.col(f"_next_{c}")).alias(c) for c in [*values, "length"]]
        doubled = going.join(after, "end").select("node", "parent", *edges, *sums, F.col("_next_end").alias("end"), F.col("_next_more").alias("more"))
        links = written(links.where("not more").unionByName(doubled))
    return links


def _without_chains(live: DataFrame, chains: DataFrame, values: list[str], edges: list[str]) -> DataFrame:
    """Hang the end of each chain below the parent of the chain's top node, with the chain's values on the edge."""
    carried = [(F.col(v) + F.col(e)).alias(e) for v, e in zip(values, edges, strict=True)]
    tops = chains.groupBy(F.col("end").alias("node")).agg(F.max_by(F.struct("parent", *carried), "length").alias("_top"))
    moved = [F.coalesce(F.col(f"_top.{c}"), F.col(c)).alias(c) for c in ["parent", *edges]]
    return live.join(chains.select("node"), "node", "left_anti").join(tops, "node", "left").select("node", *values, *moved)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the texts of each node, whose rows follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key != node:
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(text.encode())
        yield _digest_rows(done)
    if digest is not None:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    node = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], node), pa.array([d for _, d in rows], pa.string())], ["node", "digest"])


def end_digests(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    The list of a node is written in pieces and hashed piece by piece, so it never has to fit in memory.
    """
    piece = F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy("node", piece).agg(F.array_join(ids, ",").alias("text"))
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "text")
    return ordered.mapInArrow(_digest_batches, "node struct<a: bigint, b: bigint>, digest string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    ``conv_id``, the least member, and ``depth`` name a node; ``parent_conv_id`` is the
    parent's least member.  ``n_convs`` counts members, ``n_children`` children,
    ``n_leaves`` nodes without children in the subtree.  ``saved_tokens`` sums over the
    subtree the UTF-8 bytes of each node's last text that are stored or computed only
    once if members share it.  ``ends_sha256`` digests the members that have no further turn.

    Turns are ordered by number, null first; equal numbers by a hash of their role and
    text.  A null role or text is empty.  Repeated rows are turns of their own.  Rows
    without conv_id are left out; further columns aren't read.  ``conversations`` may
    list ids that have no turns: they end at the root.  No conversations give no rows.
    """
    content = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", content.alias("_c"))
    hashed = written(
        own.select("conv_id", "turn", F.octet_length("_c.text").cast("bigint").alias("bytes"), F.struct(F.xxhash64("_c"), F.xxhash64(F.lit(1), "_c")).alias("_role_text"))
    )
    steps = written(_prefixes(numbered(hashed, ["_role_text"], name="depth")))
    root = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    lengths = hashed.groupBy("conv_id").agg(F.count("*").alias("depth"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"))
        lengths = lengths.unionByName(ids).groupBy("conv_id").agg(F.max("depth").alias("depth"))
    lengths = written(lengths)

    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    top = lengths.agg(*members).where("n_convs > 0").select(root.alias("node"), F.lit(None).cast(steps.schema["parent"].dataType).alias("parent"), F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("bytes"), "conv_id", "n_convs")
    shared = steps.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").cast("bigint").alias("depth"), F.first("bytes").alias("bytes"), *members)
    nodes = written(top.unionByName(shared))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]))

    own_values = nodes.select("node", "parent", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    totals = subtree_totals(own_values, ["n_leaves", "saved_tokens"])
    ends = steps.join(lengths, ["conv_id", "depth"]).select("node", "conv_id").union(lengths.where("depth = 0").select(root, "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, "node")
        .join(end_digests(ends), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
