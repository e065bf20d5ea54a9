"""The manifest against one built in plain Python, level by level."""

import hashlib

from pyspark.sql import functions as F

from marquee.llm.manifest import FIELDS, manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some nodes, and the neighbours of each on the way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for node, path in enumerate(paths):
            run = at[node] // 16 * 16
            path.append((nodes[run : at[node]], nodes[at[node] + 1 : run + 16]))
            at[node] //= 16
        nodes = [sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def leaf(row) -> str:
    return sha("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def plain_manifest(rows) -> dict:
    trees = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))):
        trees.setdefault((row["source"] is not None, (row["source"] or "").encode()), []).append(row)
    names = sorted(trees)
    climbed = {n: climb([leaf(r) for r in trees[n]]) for n in names}
    root, above = climb([climbed[n][0] for n in names])
    found = {}
    for n, upper in zip(names, above, strict=True):
        for row, path in zip(trees[n], climbed[n][1], strict=True):
            node, proof = leaf(row | {"text": row["copied"]}), ""
            for before, after in [*path, *upper]:
                proof += "".join(before + after)
                node = sha("".join([*before, node, *after]))
            found.setdefault(row["doc_id"], []).append((leaf(row), climbed[n][0], root, sha(proof), node, node == root))
    return {k: sorted(v) for k, v in found.items()}


def check(docs):
    rows = [r.asDict() for r in docs.collect()]
    result = manifest(docs, received={"text": "copied"})
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = {}
    for r in result.collect():
        found.setdefault(r[0], []).append(tuple(r[1:]))
    assert {k: sorted(v) for k, v in found.items()} == plain_manifest(rows)


def copied(docs):
    return docs.withColumn("copied", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))


def test_odd_rows_like_the_plain_manifest(odd_rows):
    check(copied(odd_rows))


def test_several_levels_of_superblocks(spark):
    """One source of 9000 rows and 40 small ones, down to a single row."""
    size = F.when(F.col("id") < 9000, "big").otherwise(F.concat(F.lit("s"), F.sqrt(F.col("id") - 9000).cast("int").cast("string")))
    docs = spark.range(0, 10600, 1, 7).select(
        F.col("id").alias("doc_id"), size.alias("source"), F.lit("en").alias("lang"), F.lit(3).alias("n_chars"), F.concat(F.lit("Text "), F.col("id")).alias("text")
    )
    check(copied(docs))


def test_one_row_and_none(spark, documents):
    one = documents.where("doc_id = 1")
    check(copied(one))
    only = manifest(one).first()
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"]
    assert manifest(documents.limit(0)).count() == 0
