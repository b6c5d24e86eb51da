"""Merkle manifests worked out by hand."""

import hashlib

from pyspark.sql import functions as F

from seastate.llm import manifest

ROWS = "doc_id long, source string, digest string, tree int, lo int, size int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def built(spark, rows):
    docs = spark.createDataFrame([(*r, 1, 1, 1) for r in rows], ROWS)
    m = manifest.merkle_manifest(docs, "doc_id", "source", "digest", keep=["doc_id", "tree"])
    m = m.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).withColumn("proof", manifest.proof_digest(F.col("proof")))
    return m.collect()


def test_no_rows(spark):
    assert built(spark, []) == []


def test_one_row_is_its_own_root(spark):
    (r,) = built(spark, [(None, None, "ab")])
    assert (r.leaf, r.subroot, r.root, r.folded, r.proof) == ("ab", "ab", "ab", "ab", sha())


def test_two_groups(spark):
    rows = [(k, "b", f"b{k}") for k in (5, 2, 3, 9)] + [(1, None, "n1"), (7, "", "e7"), (7, "", "e7")]
    got = {(r.leaf, r.doc_id): r for r in built(spark, rows)}
    run, last = sha("b2", "b3", "b5"), sha("b9")
    b, empty = sha(run, last), sha("e7", "e7")
    root = sha("n1", empty, b)  # no group, the empty name, b
    assert {r.root for r in got.values()} == {r.folded for r in got.values()} == {root}
    assert got["b3", 3].subroot == b and got["e7", 7].subroot == empty and got["n1", 1].subroot == "n1"
    assert got["b3", 3].proof == sha("b2", "b5", last, "n1", empty)
    assert got["b9", 9].proof == sha(run, "n1", empty)
    assert got["n1", 1].proof == sha(empty, b)


def test_a_changed_row_is_found_in_a_large_group(spark):
    rows = [(k, "hot" if k % 40 else f"s{k}", sha(str(k))) for k in range(400)]
    got = built(spark, rows)
    assert len(got) == 400 and {r.folded for r in got} == {got[0].root}
    changed = built(spark, [(k, s, sha("x") if k == 17 else d) for k, s, d in rows])
    assert changed[0].root != got[0].root


def test_values_with_borders_and_nulls_have_digests_of_their_own(spark):
    rows = [("a", "bc", None), ("ab", "c", None), ("ab", None, "c"), ("", None, None), (None, "", None), ("é", "-", "1:x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(manifest.row_digest([F.col(c) for c in "abc"])).collect()]
    assert len(set(got)) == len(rows)
    assert got[-1] == sha("2:é", "1:-", "3:1:x")
