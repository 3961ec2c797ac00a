"""Proofs of the manifest against whole trees built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pooltrack.llm.merkle import addresses, leaf_digest, with_proofs


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def path(tree: list[list[str]], place: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for level in tree[:-1]:
        first = place - place % 3
        found.append((level[first:place], level[place + 1:first + 3]))
        place //= 3
    return found


@pytest.mark.parametrize("height", [1, 2, 7])
def test_proofs_equal_those_of_a_tree_in_memory(spark, height):
    # Made-up rows: sources of 1 to 50 documents, one without a name, nulls and a repeated id.
    sizes = {None: 4, "": 1, "a": 50, "b": 9, "é": 10, "z": 27}
    rows = [(100 * n + i, source, f"text {i}\n" if i % 4 else None) for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "b", "no id"), (205, "a", "again"), (205, "a", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    leaves = docs.select("*", leaf_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"),
                         leaf_digest(F.col("doc_id"), F.col("source"), changed).alias("claimed"))

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = {}
    for doc, source, text in rows:
        claimed = text + "!" if text and doc is not None and doc % 5 == 0 else text
        sources.setdefault(source, []).append((doc is not None, doc or 0, digest(*map(value, (doc, source, text))),
                                               digest(*map(value, (doc, source, claimed)))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: levels([leaf for *_, leaf, _ in sorted(sources[name])]) for name in names}
    upper = levels([trees[name][-1][0] for name in names])
    expected = []
    for n, name in enumerate(names):
        for i, (known, doc, leaf, claimed) in enumerate(sorted(sources[name])):
            proof, found = path(trees[name], i) + path(upper, n), claimed
            for left, right in proof:
                found = digest(*left, found, *right)
            expected.append((doc if known else None, leaf, trees[name][-1][0], upper[-1][0],
                             digest(*[d for pair in proof for side in pair for d in side]), found, found == upper[-1][0]))
            assert (leaf == claimed) == expected[-1][-1]
    assert sorted(map(tuple, with_proofs(leaves, height).collect()), key=str) == sorted(expected, key=str)


def test_addresses_are_gapless_and_keep_lower_subtrees_together():
    for height in range(7):
        assert sorted(a for level in addresses(height) for a in level) == list(range((3 ** (height + 1) - 1) // 2))
    assert [level.tolist() for level in addresses(3)] == [
        [0], [1, 2, 3], [4, 8, 12, 16, 20, 24, 28, 32, 36], [a for a in range(4, 40) if a % 4]]


def test_an_empty_table_and_a_single_document(spark):
    one = spark.createDataFrame([(1, "s", "x")], "doc_id long, source string, text string").withColumns(
        {"leaf": leaf_digest(F.col("text")), "claimed": leaf_digest(F.col("text"))})
    assert with_proofs(one.limit(0)).count() == 0
    row = with_proofs(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest() and row.verified
