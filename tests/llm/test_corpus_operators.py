"""Corpus operators against plain versions, on small texts made up here."""

import hashlib
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seastate.llm import (
    components,
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    shards,
    token_counts,
    tokens,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, id string, copy int, row int"


def prose(seed, n, words=400):
    r = random.Random(seed)
    return " ".join(f"{r.choice('bcdfg')}{r.choice('aeiou')}{r.randrange(words)}" for _ in range(n))


def edited(text, every):
    words = text.split(" ")
    words[::every] = [f"new{k}" for k in range(len(words[::every]))]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 120)
    return [
        None, "", " \n\t ", "one two", "one two", "A\x1cb  c d　e", "näive été 你好", "it's <|endoftext|> we'll  go\n\n",
        long, long, edited(long, 60), edited(long, 30), prose(2, 90) + "\n" + long, prose(3, 3000), "x" * 30_000, "12 34. " * 900,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The columns id, copy and row clash with names the operators use inside.
    rows = [(k if k != 4 else None, t, ("en", None, "xx")[k % 3], "a", 1, 2) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[8:9], SCHEMA).cache()


def plain(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_token_counts_equal_the_library(docs):
    spec = tokens.tokenizer_json("byte_bpe_50k.json")
    encoder = tokens.load(spec)
    want = Counter((i, len(t.encode()), len(encoder.encode(t, add_special_tokens=False).ids)) for i, t in plain(docs))
    got = token_counts.count_tokens(docs, spec, 512).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_long_texts_split_without_changing_counts():
    spec = tokens.tokenizer_json("byte_bpe_50k.json")
    text = "It's  a\n\n test,\t of 12 things! " * 50
    whole = len(tokens.load(spec).encode(text, add_special_tokens=False).ids)
    assert token_counts.text_lengths([text], tokens.PieceCache(spec, len), most=40) == [whole]


def test_packing_holds_every_piece_once(docs):
    spec = tokens.tokenizer_json("word_bpe_49k.json")
    encoder, want = tokens.load(spec), Counter()
    for i, t in plain(docs):
        ids = [*encoder.encode(t, add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 256):
            own = ids[at : at + 256]
            want[i, at // 256, at, len(own), zlib.crc32(struct.pack(f"<{len(own)}I", *own))] += 1
    got = packing.pack_documents(docs, spec, size=256).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in got)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256


def test_packing_plans_are_complete_and_tight():
    r = random.Random(5)
    for _ in range(60):
        lengths = {r.randint(1, 128): r.randint(1, 300) for _ in range(r.randint(0, 60))}
        plan, held = packing.plan_sequences(lengths, 128), Counter()
        for pieces, n in plan:
            assert n > 0 and sum(pieces) <= 128
            for length in pieces:
                held[length] += n
        assert held == Counter(lengths)
    even = {n: 50 for n in range(1, 128)}
    assert sum(n for _, n in packing.plan_sequences(even, 128)) <= 1.01 * sum(n * c for n, c in even.items()) / 128 + 1


def test_benchmark_windows_equal_a_plain_search(spark, docs, texts):
    items = [(1, " ".join(texts[8].split(" ")[20:45]).upper()), (2, "One, two!"), (2, "One, two!"), (3, None), (None, prose(3, 3000)[:400])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    windows = defaultdict(set)
    for i, t in items:
        w = words(t or "")
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add("" if i is None else str(i))
    want = Counter()
    for i, t in plain(docs):
        w, hit, found = words(t), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k : k + size])):
                    found |= names
                    hit.update(range(k, k + size))
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_overlaps(docs, bench).collect()
    assert Counter((r.doc_id, r.n_words, sum(s.end - s.first for s in r["spans"]), tuple(r["items"])) for r in got) == want
    clean = decontamination.remove_benchmark_text(docs, bench)
    assert clean.columns == docs.columns
    assert decontamination.find_overlaps(clean, bench).where("size(spans) > 0").isEmpty()
    assert clean.where("text is null").count() == 1
    assert decontamination.find_overlaps(docs, bench.limit(0)).where("size(spans) > 0").isEmpty()


def test_benchmark_text_goes_alike_in_one_block_or_many(spark, monkeypatch):
    w = prose(60, 100, 10**6).split(" ")
    texts = [" ".join(w), " ".join(w[:25]) + " " + prose(61, 60, 10**6)]
    items = [("1", " ".join(w[:40])), ("2", " ".join(w[50:80])), ("3", " ".join(w[5:18])), ("4", " ".join(w[12:25]))]
    docs, clean = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {}
    for size in (100_000, 10):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", size)
        for part in (items[:2], items[2:]):
            bench = spark.createDataFrame(part, "item_id string, text string")
            clean[size, part[0][0]] = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(docs, bench).collect()}
    assert clean[10, "1"] == clean[100_000, "1"] and 0 not in clean[10, "1"]
    assert clean[10, "3"] == clean[100_000, "3"] and w[20] not in clean[10, "3"][1]


def groups_of(sets, similarity):
    root = list(range(len(sets)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [top(k) for k in range(len(sets))]


def near_copies(n):
    """Copies of one short text with a few words replaced or left out."""
    r, words, out = random.Random(4), prose(20, 45).split(" "), []
    for k in range(n):
        own = list(words)
        for _ in range(r.randint(0, 2)):
            at = r.randrange(len(own))
            own[at : at + 1] = [f"other{r.randrange(10**6)}"] if r.random() < 0.5 else []
        out.append((k, " ".join(own)))
    return out


def test_near_duplicates_equal_all_pairs(docs):
    assert_groups(docs)


def test_links_within_a_large_family_of_near_copies(spark):
    assert_groups(spark.createDataFrame(near_copies(250), "doc_id long, text string"))


def test_links_between_documents_made_of_shared_clauses(spark):
    r, clauses = random.Random(6), [[prose(100 + 3 * at + k, 60, 10**6) for k in range(3)] for at in range(8)]
    texts = [" ".join(r.choice(c) for c in clauses) for _ in range(400)]
    assert_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def assert_groups(docs):
    rows = plain(docs)
    sets = []
    for _, t in rows:
        w = t.encode().lower().split()
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    top = groups_of(sets, 0.75)
    least = {k: min((i for (i, _), t in zip(rows, top) if t == k and i is not None), default=None) for k in set(top)}
    got = near_duplicates.document_groups(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((i, len(s), least[t]) for (i, _), s, t in zip(rows, sets, top))
    assert near_duplicates.document_groups(docs.limit(0)).isEmpty()


def test_lines_keep_one_of_each_group(spark):
    base = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [(1, f"{base}\nshort\nwords of the first document only"), (2, f"short\n{base}!\n{base}\n\nkept"), (3, None), (4, ""), (5, base), (6, "something else entirely here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.id: r.removed for r in line_dedup.duplicate_lines(docs).collect()} == {2: [0, 1, 2], 5: [0]}
    left = {r.doc_id: r.text for r in line_dedup.remove_duplicate_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: "\nkept", 3: None, 4: "", 6: rows[5][1]}


def test_lines_with_one_changed_letter_are_repeats(spark):
    lines = [prose(40 + n, n, 10**4) for n in range(8, 21)]
    changed = [f"{t[: len(t) // 2]}#{t[len(t) // 2 + 1 :]}" for t in lines]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(changed))], "doc_id long, text string")
    assert {r.id: r.removed for r in line_dedup.duplicate_lines(docs).collect()} == {2: [*range(len(lines))]}


def test_a_family_of_alike_beginnings_takes_few_jobs(spark):
    common = prose(300, 30, 10**6)
    lines = [f"{common} {prose(301 + k, 5, 10**6)}" for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    spark.sparkContext.setJobGroup("families", "lines that begin alike")
    try:
        got = {r.id for r in line_dedup.duplicate_lines(docs).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    groups = groups_of([{t[k : k + 5] for k in range(len(t) - 4)} for t in lines], 0.75)
    assert got == {k for k, g in enumerate(groups) if g in groups[:k]}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("families")) < 60


def test_components_of_random_graphs(spark):
    r = random.Random(2)
    edges = [(r.randrange(80), r.randrange(80)) for _ in range(60)] + [(k, k + 1) for k in range(100, 130)]
    want = {n: min(m for m in range(140) if m in reach) for n in {x for e in edges if e[0] != e[1] for x in e} for reach in [reachable(n, edges)]}
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {x.node: x.root for x in got.collect()} == want


def reachable(n, edges):
    seen, todo = {n}, [n]
    while todo:
        x = todo.pop()
        for a, b in edges:
            for y in ((b,) if a == x else (a,) if b == x else ()):
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
    return seen


def test_shards_are_even_and_gapless(docs, spark):
    many = docs.select("doc_id", "lang", F.explode(F.array_repeat("text", 20)).alias("text")).where("length(text) < 2000 or text is null")
    got = shards.assign_shards(many, ["lang", "doc_id"], shards=5).collect()
    assert len(got) == many.count()
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r)
    sizes = [sum(r["size"] for r in rows) for rows in by.values()]
    assert len(by) == 5 and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by.values())
    assert shards.assign_shards(docs.limit(0), ["lang", "doc_id"], shards=5).isEmpty()


# Addresses and numbers below are made up for the test.
PERSONAL = [
    "a@b.com_x@c.org a@b@c.de", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.003.004", "4111 1111 1111 1111 4111-1111-1111-1111-4 12", "+1 (504) 555-2652) +12 3 +44 20 7946 0958",
    "ä€\U0001f600 x.y@z-1.co..uk", None, "", "1" * 5000, "1." * 6000, "a@" + "b." * 8000 + "c", " 4-" * 3000,
]


def test_exact_personal_data_equals_plain_patterns(spark):
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(v):
        d = [int(c) for c in v if c.isdigit()][::-1]
        return 12 <= len(d) <= 19 and sum(sum(divmod(x * (1 + k % 2), 10)) for k, x in enumerate(d)) % 10 == 0

    valid = (lambda v: True, lambda v: all(int(x) < 256 for x in v.split(".")), luhn, lambda v: 9 <= sum(c.isdigit() for c in v) <= 15)
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        found = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, PERSONAL[r.doc_id] or "") if valid[k](m[0]))
        assert [(s.start, [*personal_data.EXACT].index(s.kind), s.end) for s in r.base] == found


def test_addresses_with_a_written_out_at_are_found(spark):
    # Names and hosts are made up for the test.
    forms = ["name{}(at)host.org", "name{}[at]host.org", "name{} (at) host.org"]
    rows = [(k, f"write to {forms[k % 3].format(k)} soon") for k in range(90)] + [(k, f"about {k * 7919 + 1000000} boxes") for k in range(90, 240)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.spans} == {*range(90)}


def test_trees_learn_from_half_of_all_candidates(spark, monkeypatch):
    features = [f"cast(id * {k + 1} % 11 AS double) AS f{k}" for k in range(12)]
    rows = spark.range(60_000).selectExpr("id AS row", "0 AS start", "4 AS kind", "cast(id % 11 < 3 AS double) AS personal", *features)
    fit, seen = personal_data.GBTClassifier.fit, []
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, df: seen.append(df.count()) or fit(self, df))
    chosen = personal_data.scored(rows)
    assert seen == [rows.where("pmod(xxhash64(row, start, kind), 2) = 0").count()]
    assert chosen.where("personal = 1").count() == rows.where("personal = 1").count()


def test_quality_counts_and_distances(docs):
    profile = quality_rules.measure("The cat and the dog sat by the door of the house. " * 3, "en")
    assert quality_rules.repeated_words(np.array([1, 2, 3, 4, 5, 9, 1, 2, 3, 4, 5])) == 10
    assert quality_rules.js_distance(profile.characters, profile.characters) == 0
    assert quality_rules.js_distance(np.array([1.0, 0]), np.array([0, 1.0])) == 1
    got = quality_rules.judge_documents(docs).collect()
    assert len(got) == docs.count() and all(not r.kept for r in got if r.base_failed)
    assert quality_rules.keep_good_documents(docs).count() == sum(r.kept for r in got)


def test_url_rules_and_words(spark):
    urls = {
        None: ("", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "http://Shop.Example.com/en/1?a": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://casino.example.org/en": ("casino.example.org", "/en", None, "block"),
        "http://casinos.example.org#x": ("casinos.example.org", "", None, "allow"),
        "http://free.example.org/free": ("free.example.org", "/free", None, "allow"),
        "http://free-bets.example.org/": ("free-bets.example.org", "/", None, "block"),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert [got[k] for k in range(len(urls))] == [*urls.values()]


def test_items_digest_of_clean_documents(spark, tables):
    r = decontamination.benchmark_overlap(spark, tables("sf0.001")).where("not contaminated").first()
    assert r.items_sha256 == hashlib.sha256(b"").hexdigest()
