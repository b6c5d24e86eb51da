"""The corpus pipeline on a few documents made up here, with odd rows and
columns whose names its stages use inside."""

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline


def prose(seed, n=120):
    r = random.Random(seed)
    return " ".join("".join(r.choices("etaoinshrdlu", k=r.randint(2, 8))) + "." * (k % 12 == 11) for k in range(n))


ITEM = prose("item", 40)
NOTICE = "This page may be copied for any purpose as long as this notice stays in place"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line_removed array<int>, spans string, _gone long, copy long"


def documents():
    rows = {k: prose(k) for k in range(60)}
    rows |= {100: rows[3], 101: rows[3].replace("e", "E", 1), 102: None, 103: "", 104: "buy now " * 60}
    rows |= {105: f"{prose(105)}\n{NOTICE}\n{prose(106)}", 107: f"{prose(107)}\n{NOTICE}\n{prose(108)}"}
    rows |= {109: f"{prose(109)} {ITEM} {prose(110)}", 111: ITEM}
    return rows


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("run"))
    rows = [(k, t, "en", None, None, None, "s", 1, 2) for k, t in documents().items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    out, docs = {}, spark.read.parquet(f"{root}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
        out[name] = docs.collect()
    return out, corpus_pipeline.run(spark, root).collect()


def test_each_stage_takes_effect(stages):
    held = {name: {r.doc_id: r.text for r in rows} for name, rows in stages[0].items() if name != "packing"}
    given = documents()
    good = {*range(60), 100, 101, 105, 107, 109, 111}
    assert held["quality rules"] == {k: given[k] for k in good}
    lines = held["line dedup"]
    assert all(lines[k] == given[k] for k in range(60)) and not {100, 101} & lines.keys()
    assert NOTICE in lines[105] and NOTICE not in lines[107] and lines[107].count("\n") == 1
    assert held["near duplicates"] == lines
    clean = held["decontamination"]
    assert clean.keys() == lines.keys() - {111}
    assert ITEM not in clean[109] and clean[109].startswith(prose(109)[:-1]) and len(clean[109]) < len(lines[109])
    assert all(clean[k] == lines[k] for k in clean if k != 109)


def test_columns_stay_until_packing(stages):
    for name, rows in stages[0].items():
        if name != "packing":
            assert all((r.spans, r._gone, r.copy, r.lang) == ("s", 1, 2, "en") for r in rows)


def test_packed_sequences_hold_all_that_is_left(stages):
    staged, packed = stages[0]["packing"], stages[1]
    assert sorted((r.doc_id, r.piece, r.ids_crc32) for r in packed) == sorted((r.doc_id, r.piece, r.ids_crc32) for r in staged)
    assert {r.doc_id for r in packed} == {r.doc_id for r in stages[0]["decontamination"]}
    ends = defaultdict(int)
    for r in packed:
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and np.mean(list(ends.values())) > 1500
