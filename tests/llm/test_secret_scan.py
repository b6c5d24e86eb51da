"""Secrets: the random field against all tag sequences, exact formats against a
plain loop, and learned spans on texts it has not seen.  All credentials here
are made up for the test."""

import itertools
import random
import string

import numpy as np

from seastate.llm import secret_scan, tagger


def all_sequences(scores, pairs):
    for tags in itertools.product(range(3), repeat=len(scores)):
        steps = zip((0, *tags), (*tags, 0))
        yield tags, sum(s[t - 1] for s, t in zip(scores, tags) if t) + sum(pairs[a, b] for a, b in steps)


def test_best_sequence_and_expectations():
    r = np.random.default_rng(2)
    for _ in range(40):
        model, scores = tagger.Tagger(), r.normal(-2, 3, (6, 2))
        model.pairs = r.normal(0, 1, (3, 3))
        sequences = dict(all_sequences(scores, model.pairs))
        assert tuple(model.decode(scores)) == max(sequences, key=sequences.get)
        weight = {t: np.exp(s) for t, s in sequences.items()}
        want = sum(w * np.eye(3)[list(t)] for t, w in weight.items()) / sum(weight.values())
        chance, pairs = tagger._expected(np.concatenate([np.zeros((1, 6, 1)), scores[None]], axis=2), model.pairs)
        np.testing.assert_allclose(chance[0], want)
        seen = np.zeros((3, 3))
        for t, w in weight.items():
            np.add.at(seen, ((0, *t), (*t, 0)), w / sum(weight.values()))
        np.testing.assert_allclose(pairs, seen)


def test_exact_formats():
    text = 'é Password: "abc12345" token=short1 my_secret = abcdefgh, password:token:abcdefghijkl AKIA' + "Q" * 12 + " AKIAQ " + "0f" * 16 + " " + "a" * 31
    spans = [(kind, text[a:z]) for a, kind, z, _ in secret_scan.exact_spans(text)]
    assert spans == [("assign", 'Password: "abc12345'), ("assign", "secret = abcdefgh"), ("access", "AKIA" + "Q" * 12), ("hex", "0f" * 16)]


def prose(r, n):
    return " ".join("".join(r.choices(string.ascii_lowercase, k=r.randint(1, 9))) + r.choice(("", "", "", ",", ".")) for _ in range(n))


def value(r, letters, n=32):
    return "".join(r.choices(letters, k=n))


def test_learns_to_find_further_secrets(spark):
    r = random.Random(1)
    rows = [(k, f'{prose(r, 60)} token = "{value(r, "0123456789abcdef", 40)}" {prose(r, 60)}') for k in range(60)]
    rows += [(100 + k, f"{prose(r, 90)} call +49 30 {r.randrange(10**7)} or {r.randrange(10**9)}") for k in range(120)]
    planted = {}
    for k in range(40):
        start, secret = f"{prose(r, 40)} credential = \"", value(r, string.ascii_letters + string.digits)
        planted[1000 + k] = (len(start), len(start) + len(secret))
        rows.append((1000 + k, f'{start}{secret}" {prose(r, 40)}'))
    docs = spark.createDataFrame([(*x, "b", "s") for x in rows], "doc_id long, text string, base string, spans string")
    got = {x.doc_id: x for x in secret_scan.find_secrets(docs).collect()}
    added = {k: [(s.start, s.end) for s in x.spans if s.kind == "tagged"] for k, x in got.items()}
    assert sum(added[k] == [span] for k, span in planted.items()) >= 36
    assert sum(bool(added[k]) for k in got if k < 1000) <= 2
    assert all([s.kind for s in got[k].base] == ["assign", "hex"] for k in range(60))


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (None, "a b"), (2, "x" * 50_000), (2, "x" * 50_000), (3, "ab cd. " * 20_000 + "AKIA" + "7" * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = secret_scan.find_secrets(docs).collect()
    assert sorted((r.doc_id or 0, len(r.base)) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 0), (2, 0), (3, 1)]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
    assert all(not r.spans for r in secret_scan.find_secrets(docs.where("doc_id < 3")).collect())
