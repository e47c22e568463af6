"""Merkle trees and proofs against plain Python ones, over rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfline.llm import merkle

SHAPE = "id long, source string, text string, tree string, at string, size string, path string, row string, of string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def top(digests, fan_out):
    while len(digests) > 1:
        digests = [sha("".join(digests[i : i + fan_out])) for i in range(0, len(digests), fan_out)]
    return digests[0]


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_every_row_proves_its_place(spark, fan_out):
    rows = [(i, ["b", "b", "b", "a", None, "ä"][i % 6] if i < 90 else "b", None if i % 7 == 0 else f"é{i}", *"uvwxyz") for i in range(120)]
    rows += [rows[5], (None, "b", "no id", *"uvwxyz"), (1, "alone", "one row", *"uvwxyz")]
    encoded = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha(encoded(r[0]) + encoded(r[1]) + encoded(r[2]))
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[1], []).append(leaf(r))
    subroots = {source: top(leaves, fan_out) for source, leaves in groups.items()}
    root = top(list(subroots.values()), fan_out)

    leaves = spark.createDataFrame(rows, SHAPE).repartition(7).withColumn("leaf", merkle.row_digest("id", "source", "text"))
    other = merkle.hashed(F.concat("leaf", F.lit("!")))
    found = merkle.proofs(leaves.withColumn("changed", other), "id", "source", fan_out)
    found = found.withColumn("folded", merkle.folded("leaf")).withColumn("wrong", merkle.folded("changed")).collect()
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    for r in found:
        assert r.subroot == subroots[r.source] and r.root == root == r.folded != r.wrong
        assert (r.tree, r.of) == ("u", "z")


def test_one_row_is_its_own_root_and_none_has_no_root(spark):
    leaves = spark.createDataFrame([(1, "a", "t", *"uvwxyz")], SHAPE).withColumn("leaf", merkle.row_digest("text"))
    (row,) = merkle.proofs(leaves, "id", "source").collect()
    assert row.root == row.subroot == row.leaf == sha("1:t") and row.path == []
    assert merkle.proofs(leaves.limit(0), "id", "source").count() == 0
