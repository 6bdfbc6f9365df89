"""The hash tree against a plain one that keeps whole lists of nodes."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from gridcarbon.llm.hash_tree import FAN_OUT, build, leaf_digest, replaced, tree_versions

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, position long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(source, doc_id, text) -> str:
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, None, 7, text)))


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf all digests beside its way up."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % FAN_OUT
            beside[i] += "".join(nodes[first:place] + nodes[place + 1:first + FAN_OUT])
            at[i] = place // FAN_OUT
        nodes = [digest("".join(nodes[i:i + FAN_OUT])) for i in range(0, len(nodes), FAN_OUT)]
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> tuple[str, dict]:
    sources = sorted({x[0] for x in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {s: sorted((x for x in rows if x[0] == s), key=lambda x: (x[1], leaf(*x))) for s in sources}
    built = {s: plain_tree([leaf(*x) for x in trees[s]]) for s in sources}
    root, above = plain_tree([built[s][0] for s in sources])
    return root, {(x[1], leaf(*x)): (built[s][0], digest(own + top))
                  for s, top in zip(sources, above) for x, own in zip(trees[s], built[s][1])}


def test_manifest_and_versions_equal_plain_trees(spark):
    rows = [("big", i, f"text {i}") for i in range(4200)]  # more than one block of leaves
    rows += [(f"s{i}", 5000 + i, "Ünï code") for i in range(20)]
    rows += [(None, 6000, "x" * 100_000), ("", 6001, None), ("", 6002, ""), ("twice", 6003, "same"), ("twice", 6003, "same")]
    docs = spark.createDataFrame([(i, t, None, s, 7, "clash", 1) for s, i, t in rows], SCHEMA).repartition(5)
    changed = F.when(F.col("doc_id") % 7 == 0, leaf_digest({"text": F.lit("new")}))
    found = tree_versions(docs, changed).collect()
    root, leaves = plain_manifest(rows)
    assert len(found) == len(rows) and {x.root for x in found} == {root}
    assert {(x.doc_id, x.leaf): (x.subroot, x.siblings_sha256) for x in found} == leaves
    assert all((x.new_root is None) == (x.doc_id % 7 != 0) for x in found)
    for changed_id in (0, 4095, 4197, 5005, 6000):  # each change makes a version of its own
        if changed_id % 7 == 0:
            new = [(s, i, "new" if i == changed_id else t) for s, i, t in rows]
            assert {x.new_root for x in found if x.doc_id == changed_id} == {plain_manifest(new)[0]}


def test_versions_share_untouched_nodes():
    root = build([digest(str(i)) for i in range(300)], 3)
    version = replaced(root, 20, digest("new"), 3)
    assert version.digest == build([digest("new" if i == 20 else str(i)) for i in range(300)], 3).digest
    assert [a is b for a, b in zip(root.children, version.children)] == [False, True]
    assert [a is b for a, b in zip(root.children[0].children, version.children[0].children)] == [i != 1 for i in range(16)]


def test_no_documents(spark):
    assert tree_versions(spark.createDataFrame([], SCHEMA)).count() == 0
