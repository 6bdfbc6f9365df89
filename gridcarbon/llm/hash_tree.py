"""Hash tree over all documents of a corpus, and what a change of single documents does to its root.

The documents of a source are the leaves of one tree, and the roots of all sources are the
leaves of the top tree. Every 16 consecutive nodes have one parent. Nodes never change: a
changed leaf makes a new version of the tree that copies only the leaf's ancestors and
shares all other nodes.

No task holds a whole tree. A task builds aligned blocks of up to 16**3 leaves; the roots of
the blocks are the leaves of the next blocks above, until one node is left. Each block then
learns the path from its own root to the top, and continues its versions along it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcarbon.session import new_run_dir

FAN_OUT = 16
BLOCK_LEVELS = 3
BLOCK = FAN_OUT ** BLOCK_LEVELS

# The way from a node to the root: at each level, the digests before and after it in its run of 16.
PATH = "array<struct<before:string,after:string>>"
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_PATHS = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("path", _PATH), ("root", pa.string())])
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns: dict[str, Column] | None = None) -> Column:
    """Digest of a document; ``columns`` replaces some of its fields by other values.

    Each field enters as its length in bytes, a colon and the value, or as "-" if it is null, so
    that no two different documents give the same input.
    """
    def entry(name: str) -> Column:
        value = (columns or {}).get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(entry, FIELDS)).cast("binary"), 256)


class Node(NamedTuple):
    """A node of a tree; versions share those that they have in common."""

    digest: str
    children: tuple[Node, ...] = ()


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(digest_of("".join(x.digest for x in children)), children)


def levels_of(size: int) -> int:
    """Levels that a block adds above its leaves, in a tree with ``size`` nodes on the block's lowest level."""
    levels = 0
    while levels < BLOCK_LEVELS and FAN_OUT ** levels < size:
        levels += 1
    return levels


def build(digests: list[str], levels: int) -> Node:
    """The tree over the leaves of one block."""
    nodes = [Node(x) for x in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i:i + FAN_OUT])) for i in range(0, len(nodes), FAN_OUT)]
    return nodes[0]


def replaced(root: Node, place: int, digest: str, levels: int) -> Node:
    """The version of the tree with another digest for the leaf at ``place``."""
    if not levels:
        return Node(digest)
    i, rest = divmod(place, FAN_OUT ** (levels - 1))
    changed = replaced(root.children[i], rest, digest, levels - 1)
    return parent((*root.children[:i], changed, *root.children[i + 1:]))


def paths(root: Node, levels: int, above: tuple = ()) -> Iterator[tuple]:
    """For each leaf in order: the digests before and after it and each of its ancestors, from the leaf up."""
    if not levels:
        yield above
        return
    digests = [x.digest for x in root.children]
    for i, child in enumerate(root.children):
        step = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1:])}
        yield from paths(child, levels - 1, (step, *above))


def continued(digest: str, path: list[dict]) -> str:
    """The root that a node leads to."""
    for step in path:
        digest = digest_of(step["before"] + digest + step["after"])
    return digest


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their position in their tree and the tree's size, in order of tree and ``order``.

    The sorted rows are written to ``folder``; each written part then needs only the number of
    rows in the parts before it, so a tree may spread over any number of tasks.
    """
    keys = ["tree", *order]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    rows = rows.sparkSession.read.parquet(folder)
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """One row for each aligned block of nodes, with ``columns`` of its nodes in order."""
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("position", *columns))).alias("nodes"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        root = build([x["digest"] for x in row["nodes"]], levels_of(row["size"]))
        yield pa.RecordBatch.from_pylist([{"tree": row["tree"], "position": row["block"], "size": -(-row["size"] // BLOCK),
                                           "digest": root.digest}])


def _paths_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        levels = levels_of(row["size"])
        root = build([x["digest"] for x in row["nodes"]], levels)
        yield pa.RecordBatch.from_pylist([
            {"tree": x.get("source", row["tree"]), "position": x["position"], "path": [*path, *row["path"]], "root": row["root"]}
            for x, path in zip(row["nodes"], paths(root, levels))], _PATHS)


def _climb(nodes: DataFrame, folder: str) -> DataFrame:
    """tree, block, path and root for each block of ``nodes``: the way from the block's root to the top."""
    _blocks(nodes, "digest").mapInArrow(_tops, "tree string, position long, size long, digest string").write.parquet(folder)
    tops = nodes.sparkSession.read.parquet(folder)
    if (tops.agg(F.max("size")).first()[0] or 1) == 1:
        above = tops.select("tree", "position", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    else:
        above = _with_paths(tops, ["digest"], f"{folder}-up").mapInArrow(
            _paths_below, f"tree string, position long, path {PATH}, root string")
    return above.withColumnRenamed("position", "block")


def _with_paths(nodes: DataFrame, columns: list[str], folder: str) -> DataFrame:
    """The blocks of ``nodes``, each with the path from its root to the top."""
    return _blocks(nodes, *columns).join(_climb(nodes, folder), ["tree", "block"])


def _versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        levels, path = levels_of(row["size"]), [*row["path"], *row["top_path"]]
        root = build([x["digest"] for x in row["nodes"]], levels)
        above = "".join(x["before"] + x["after"] for x in path)
        found = []
        for i, (leaf, own) in enumerate(zip(row["nodes"], paths(root, levels))):
            version = replaced(root, i, leaf["changed"], levels) if leaf["changed"] else root
            found.append({
                "doc_id": leaf["doc_id"], "leaf": leaf["digest"], "subroot": row["root"], "root": row["top_root"],
                "siblings_sha256": digest_of("".join(x["before"] + x["after"] for x in own) + above),
                "new_root": continued(version.digest, path) if version is not root else None})
        yield pa.RecordBatch.from_pylist(found, VERSIONS)


VERSIONS = pa.schema([("doc_id", pa.int64()), *((x, pa.string()) for x in ("leaf", "subroot", "root", "siblings_sha256", "new_root"))])


def tree_versions(docs: DataFrame, changed: Column | None = None) -> DataFrame:
    """The manifest of ``docs``, and the root of the version that each changed document makes.

    ``docs`` has doc_id, source, lang, n_chars and text; ``changed`` is the digest of a document's
    new content, null where it stays. Returns for each row doc_id, leaf, subroot (of its source),
    root (of the corpus), siblings_sha256 (digest of all digests that lead from the leaf to the root)
    and new_root (null where nothing changed). Any column may be null; documents without a source
    form a source of their own, which comes first. Repeated rows are leaves each; other columns
    are ignored, and an empty table gives no rows.
    """
    folder, spark = new_run_dir(docs.sparkSession, "hash-tree"), docs.sparkSession
    # Hash first: only digests are sorted and grouped, never texts.
    docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                leaf_digest().alias("digest"), (F.lit(None) if changed is None else changed).cast("string").alias("changed")
                ).write.parquet(f"{folder}/leaves")
    leaves = numbered(spark.read.parquet(f"{folder}/leaves"), ["doc_id", "digest", "changed"], f"{folder}/numbered")
    _with_paths(leaves, ["doc_id", "digest", "changed"], f"{folder}/sources").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    sources = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    top = _with_paths(numbered(sources, ["source"], f"{folder}/tops"), ["source", "digest"], f"{folder}/top").mapInArrow(
        _paths_below, f"tree string, position long, path {PATH}, root string").select(
        "tree", F.col("path").alias("top_path"), F.col("root").alias("top_root"))
    return blocks.join(top, "tree").mapInArrow(
        _versions, "doc_id long, leaf string, subroot string, root string, siblings_sha256 string, new_root string")
