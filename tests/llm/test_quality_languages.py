"""Quality rules on languages without word lists, and counts by a plain version."""

import random
from collections import Counter

import pytest

from seastate.llm import quality_rules

LETTERS = {
    "pt": "aeosrindmutcãçéõ", "ru": "оеаинтсрвлкмдпу", "el": "αοιετσνηυρπκμλ", "ja": "のにはをたがでてとしれさ", "en": "etaoinshrdlu",
}


def prose(r, letters, n=80):
    word = lambda: "".join(r.choices(letters, k=r.randint(2, 9)))
    return " ".join(word().capitalize() if k % 12 == 0 else word() + "." * (k % 12 == 11) for k in range(n))


@pytest.fixture(scope="module")
def judged(spark):
    r = random.Random(3)
    langs = ["ru"] * 900 + ["pt"] * 500 + ["el"] * 400 + ["ja"] * 160 + ["en"] * 40 + [None] * 3 + ["rare"] * 5
    rows = [(k, prose(r, LETTERS.get(lang, "abcdefg")), lang) for k, lang in enumerate(langs)]
    rows += [(10_000 + k, " ".join(f"#{r.randrange(10**6)}$%" for _ in range(80)), lang) for k, lang in enumerate(["ru", "pt", "el", "ja", "en"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return {r.doc_id: (r.kept, lang) for r, (_, _, lang) in zip(sorted(quality_rules.judge_documents(docs).collect(), key=lambda r: r.doc_id), rows)}


def test_good_documents_of_rare_languages_stay(judged):
    lost = Counter(lang for k, (kept, lang) in judged.items() if k < 10_000 and not kept)
    assert not lost


def test_symbols_for_text_go_in_every_language(judged):
    assert not any(kept for k, (kept, _) in judged.items() if k >= 10_000)


def plain(text):
    words, now = [], ""
    for c in text:
        if c in " \t\n\v\f\r":
            words += [now] * bool(now)
            now = ""
        else:
            now += c
    words += [now] * bool(now)
    windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    inside = {k + i for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for i in range(5)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if line.strip(" \t\n\v\f\r"):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside)


def test_counts_equal_a_plain_version():
    r = random.Random(8)
    texts = ["", " \n", "a", "a b c d e a b c d e", "x\n\x1cy z\nx\n \nx", "é　ü a b\n" * 3]
    texts += ["".join(r.choices("ab \n#", k=r.randint(0, 80))) for _ in range(300)]
    for text in texts:
        m = quality_rules.measure(text, None)
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain(text)
