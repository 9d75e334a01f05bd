"""A Merkle manifest of a dataset: one root hash vouches for every document.

Each source has a tree over its documents' digests, ordered by doc_id, and the
roots of these trees form a last tree. Up to three neighbouring nodes share a parent,
which is the hash of their digests.

Trees are built and stored in blocks, aligned subtrees of fixed height. Spark builds
all blocks of a layer at once; their roots are the leaves of the next layer, and so
on until each tree has a single root. So no task ever holds more than one block's
documents, however large a source is. Inside a block nodes lie in van Emde Boas
order: the subtree is split at half its height, the top part is stored first and the
bottom parts after it, each in the same way. Nodes that are close in the tree are
then close in storage at any scale, and a node's address follows from arithmetic
alone. Building, looking up siblings and checking all go through these addresses.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import saved
from ledgerlens.operators.ranking import global_positions

FANOUT = 3
# Levels of parents in a block: 3 ** 8 documents.
BLOCK_HEIGHT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64
_PATH = "array<struct<before:string,after:string>>"


def subtree_size(levels: int) -> int:
    return (FANOUT ** levels - 1) // (FANOUT - 1)


@lru_cache(maxsize=32)
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of each level of a subtree are stored, from its root down."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    top = levels // 2
    bottom = levels - top
    bases = subtree_size(top) + np.arange(FANOUT ** top) * subtree_size(bottom)
    return (*addresses(top), *((bases[:, None] + level).ravel() for level in addresses(bottom)))


def levels_for(leaves: int) -> int:
    levels = 1
    while FANOUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def build_subtree(digests: np.ndarray, levels: int) -> np.ndarray:
    """All nodes over ``digests`` (n x 32 bytes) in storage order; unused places stay zero."""
    nodes = np.zeros((subtree_size(levels), 32), np.uint8)
    place, n = addresses(levels), len(digests)
    nodes[place[-1][:n]] = digests
    for depth in range(levels - 1, 0, -1):
        text = nodes[place[depth][:n]].tobytes().hex().encode()
        n = -(-n // FANOUT)
        parents = b"".join(sha256(text[at:at + FANOUT * _HEX]).digest()
                           for at in range(0, len(text), FANOUT * _HEX))
        nodes[place[depth - 1][:n]] = np.frombuffer(parents, np.uint8).reshape(n, 32)
    return nodes


def level_texts(nodes: bytes, levels: int, leaves: int) -> list[str]:
    """Hex digests of each level below the root, from the leaves up."""
    stored, texts = np.frombuffer(nodes, np.uint8).reshape(-1, 32), []
    for place in reversed(addresses(levels)[1:]):
        texts.append(stored[place[:leaves]].tobytes().hex())
        leaves = -(-leaves // FANOUT)
    return texts


def siblings(texts: list[str], leaf: int) -> list[tuple[str, str]]:
    """Digests before and after a leaf's ancestor among its siblings, level by level."""
    found = []
    for text in texts:
        first = leaf // FANOUT * FANOUT
        found.append((text[first * _HEX:leaf * _HEX], text[(leaf + 1) * _HEX:(first + FANOUT) * _HEX]))
        leaf //= FANOUT
    return found


def leaf_digest(*columns: str) -> Column:
    """SHA-256 (hex) of a row: each value with its length in bytes, so that no two rows read alike."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """Build the blocks of one layer from its nodes (tree, place, size, digest)."""
    width = FANOUT ** height

    def build(group: pa.Table) -> pa.Table:
        place, size = group["place"].to_numpy(), group["size"][0].as_py()
        digests = np.frombuffer(b"".join(group["digest"].to_pylist()), np.uint8).reshape(-1, 32)
        levels = height + 1 if size > width else levels_for(size)
        built = build_subtree(digests[np.argsort(place)], levels)
        return pa.table({"tree": group["tree"][:1], "block": group["block"][:1], "size": [size],
                         "levels": pa.array([levels], pa.int32()), "leaves": pa.array([len(place)], pa.int32()),
                         "nodes": [built.tobytes()], "top": [built[0].tobytes()]})

    return nodes.withColumn("block", F.expr(f"place div {width}")).groupBy("tree", "block").applyInArrow(
        build, "tree long, block long, size long, levels int, leaves int, nodes binary, top binary")


def _layers(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all layers, bottom layer first, and the root of each tree (tree, top)."""
    width, layers, roots = FANOUT ** height, [], None
    while not layers or not nodes.isEmpty():
        layers.append(saved(_blocks(nodes, height)))
        done = layers[-1].where(F.col("size") <= width).select("tree", "top")
        roots = done if roots is None else roots.union(done)
        nodes = layers[-1].where(F.col("size") > width).select(
            "tree", F.col("block").alias("place"), F.expr(f"(size - 1) div {width} + 1").alias("size"),
            F.col("top").alias("digest"))
    return layers, roots


def _with_path(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """Blocks with the siblings that their roots meet in the layers above."""
    nothing = F.array().cast(_PATH)
    if above is None:
        return blocks.withColumn("path", nothing)
    return blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"], "left") \
                 .withColumn("path", F.coalesce("path", nothing))


def _leaf_paths(layers: list[DataFrame], height: int) -> DataFrame | None:
    """(tree, place, path): what every leaf of the first layer meets on its way up."""
    if not layers:
        return None
    width = FANOUT ** height

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                texts = level_texts(row["nodes"], row["levels"], row["leaves"])
                first = row["block"] * width
                paths = [[{"before": a, "after": b} for a, b in siblings(texts, i)] + row["path"]
                         for i in range(row["leaves"])]
                yield pa.RecordBatch.from_pydict(
                    {"tree": [row["tree"]] * len(paths), "place": list(range(first, first + len(paths))),
                     "path": paths}, schema)

    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    schema = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("path", pa.list_(step))])
    return _with_path(layers[0], _leaf_paths(layers[1:], height)).mapInArrow(
        run, f"tree long, place long, path {_PATH}")


@dataclass(frozen=True)
class Manifest:
    """Stored trees. ``leaves``: doc_id, leaf, tree, place; ``blocks``: nodes and the way to the root."""

    leaves: DataFrame
    blocks: DataFrame
    columns: tuple[str, ...]
    height: int


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = LEAF_COLUMNS,
                   height: int = BLOCK_HEIGHT) -> Manifest:
    """Hash every row of ``docs`` and build the trees over ``source`` and ``doc_id``.

    A null source comes first, then sources in byte order. Every row is a leaf,
    repeated rows too; rows that share a doc_id are ordered by their digests and
    a null doc_id comes first. Columns beyond ``columns`` don't matter.
    """
    rows = saved(docs.select("doc_id", "source", F.unhex(leaf_digest(*columns)).alias("digest")))
    ordered = global_positions(rows, [F.asc_nulls_first(c) for c in ("source", "doc_id", "digest")])
    # a source's tree is named by the place of its first row; large sources span range partitions
    spans = ordered.groupBy("_range_partition", "source").agg(
        F.min("_position").alias("first"), F.count("*").alias("n"))
    trees = spans.groupBy("source").agg(F.min("first").alias("tree"), F.sum("n").alias("size"))
    spans = spans.alias("s").join(trees.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("_range_partition").alias("_part"), F.col("s.source").alias("_source"), "tree", "size")
    leaves = saved(ordered.join(spans, F.expr("_range_partition = _part and source <=> _source")).select(
        "doc_id", "digest", "tree", "size", (F.col("_position") - F.col("tree")).alias("place")))
    layers, subroots = _layers(leaves, height)
    numbered = saved(global_positions(subroots, [F.asc("tree")]).select(
        F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("tree"), (F.col("_position") - 1).alias("place"),
        F.col("_count").alias("size"), F.col("top").alias("digest")))
    last_layers, root = _layers(numbered, height)
    ends = numbered.join(_leaf_paths(last_layers, height), ["tree", "place"]).select(
        F.col("_tree").alias("tree"), F.col("digest").alias("subroot"),
        root.select("top").scalar().alias("root"), F.col("path").alias("_rest"))
    blocks = _with_path(layers[0], _leaf_paths(layers[1:], height)).join(ends, "tree").withColumn(
        "path", F.concat("path", "_rest")).select("tree", "block", "levels", "leaves", "nodes", "path",
                                                  "subroot", "root")
    return Manifest(leaves.select("doc_id", "digest", "tree", "place"), saved(blocks), columns, height)


def check_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Hash ``docs`` anew and fold every digest up to a root with the manifest's siblings.

    One row per leaf of the manifest: doc_id, leaf, subroot, root, proof (the
    siblings' digests joined from the leaf up), folded_root and verified, which
    tells whether both roots agree. Documents missing from ``docs`` have a null
    folded_root and are not verified; unknown ones are left out. If several rows
    share a doc_id, a leaf is checked with the row that is equal to it, if any.
    """
    width = FANOUT ** manifest.height
    shown = docs.select("doc_id", F.unhex(leaf_digest(*manifest.columns)).alias("shown")).groupBy(
        F.col("doc_id").alias("_doc")).agg(F.collect_set("shown").alias("_shown"))
    claimed = F.when(F.array_contains("_shown", F.col("digest")), F.col("digest")).otherwise(F.array_min("_shown"))
    asked = manifest.leaves.join(shown, F.expr("doc_id <=> _doc"), "left").select(
        "tree", F.expr(f"place div {width}").alias("block"), (F.col("place") % width).alias("place"), "doc_id",
        F.hex("digest").alias("leaf"), F.hex(claimed).alias("claimed"))

    def fold(asked: pa.Table, blocks: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        texts = level_texts(block["nodes"], block["levels"], block["leaves"])
        above = [(step["before"], step["after"]) for step in block["path"]]
        shared = "".join(before + after for before, after in above)
        ends: dict[str, str] = {}  # equal block roots fold to the same end
        proofs, folded = [], []
        for place, value in zip(asked["place"].to_pylist(), asked["claimed"].to_pylist(), strict=True):
            steps = siblings(texts, place)
            proofs.append("".join(before + after for before, after in steps) + shared)
            if value is not None:
                top = fold_up(value.lower(), steps)
                value = ends.get(top) or ends.setdefault(top, fold_up(top, above))
            folded.append(value)
        root, n = block["root"].hex(), len(proofs)
        return pa.table({
            "doc_id": asked["doc_id"], "leaf": [leaf.lower() for leaf in asked["leaf"].to_pylist()],
            "subroot": [block["subroot"].hex()] * n, "root": [root] * n, "proof": proofs,
            "folded_root": pa.array(folded, pa.string()), "verified": [value == root for value in folded]})

    return asked.groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(
        fold, "doc_id long, leaf string, subroot string, root string, proof string, folded_root string, "
              "verified boolean")


def fold_up(digest: str, steps: list[tuple[str, str]]) -> str:
    """The root that a digest leads to, given its siblings at each step."""
    for before, after in steps:
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest
