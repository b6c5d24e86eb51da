"""Quality rules: repetition limits and distance from a language's profile.

Every document gives two histograms: classes of its characters, and how often
it uses its language's most common words.  The profile of a language is the
mean of its documents' histograms over the whole corpus.  A document that is
long enough to judge and far from the profile, by Jensen-Shannon distance, is
rejected; so is one that is too short or repeats itself too much.

Every language of the corpus has a profile of its own; without common words on
record it is one of characters alone.  Where the language is unknown or rare,
only length and repetition count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The most common words of each language's running text.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so".split(),
    "en": "the of and to a in that is was he for it with as his on be at by i this had not are but from or have an they".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec".split(),
}
MIN_DOCUMENTS = 30  # a language with fewer to learn from has no profile

MIN_WORDS = 10
REPEAT_PERCENT = 20
MIN_JUDGED_WORDS = 50  # shorter texts have too few words for a distance
MOST_DISTANCE = 0.39  # of both histograms together
SHORT_TEXT = 0.5  # a text of n words may be farther by this over the root of n, its sampling error
SYMBOLS = "#*$%&|<>"

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\v\f\r", ".,;:'\"()-?")
# Scripts by the first byte of their characters in UTF-8: accented Latin, Greek,
# Cyrillic, Hebrew and its neighbours, Arabic, South Asian, general signs, kana,
# Chinese, Korean, all else.
_SCRIPTS = (0xC2, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE2, 0xE3, 0xE4, 0xEA, 0xEE)
_OTHER_ASCII = len(_CLASSES)
N_CLASSES = len(_CLASSES) + 1 + len(_SCRIPTS)


def _class_table():
    table = np.full(256, N_CLASSES)  # bytes that go on with a character count for nothing
    table[:128] = _OTHER_ASCII
    for k, members in enumerate(_CLASSES):
        table[list(members.encode())] = k
    for k, first in enumerate(_SCRIPTS):
        table[first:] = _OTHER_ASCII + 1 + k
    return table


_CLASS_OF_BYTE = _class_table()


@dataclass
class Measures:
    """What the rules look at in one text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    characters: np.ndarray
    common: np.ndarray

    def failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > REPEAT_PERCENT * self.n_words


def repeated_words(codes: np.ndarray, window: int = 5) -> int:
    """Words that lie in a window of words found twice or more."""
    n = len(codes) - window + 1
    if n < 2:
        return 0
    key, distinct = codes[:n], int(codes.max()) + 1
    for k in range(1, window):  # numbers each run of words, one word at a time
        key = key * distinct + codes[k : k + n]
        if int(key.max()) >= (1 << 62) // distinct:
            key = np.unique(key, return_inverse=True)[1]
    _, place, times = np.unique(key, return_inverse=True, return_counts=True)
    first = np.flatnonzero(times[place] > 1)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str, lang: str | None) -> Measures:
    """Counts of one text.  Words are what ASCII white space parts."""
    data = text.encode()
    words = data.split()
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    common = COMMON_WORDS.get(lang, ())
    counts = np.zeros(len(common) + 1)
    if common and words:
        times = np.bincount(codes, minlength=len(numbers))
        places = {w.encode(): k for k, w in enumerate(common)}
        for word, times_used in zip(numbers, times.tolist()):
            counts[places.get(word.lower().strip(b".,;:!?"), len(common))] += times_used
    return Measures(
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(codes),
        np.bincount(_CLASS_OF_BYTE[np.frombuffer(data, np.uint8)], minlength=N_CLASSES)[:N_CLASSES].astype(float),
        counts,
    )


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    half = lambda x: float(np.sum(x[x > 0] * np.log2(x[x > 0] / m[x > 0])))
    return max(0.0, (half(p) + half(q)) / 2) ** 0.5


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Character and common-word profile of each language that has MIN_DOCUMENTS
    within the limits, from all of them.

    Documents weigh alike, whatever their length.  A few dozen numbers for each
    such language come to the driver.
    """

    def add_up(batches):
        totals: dict = {}
        for b in batches:
            for text, lang in zip(b.column("text").to_pylist(), b.column("lang").to_pylist()):
                m = measure(text, lang)
                if lang and m.n_words >= MIN_JUDGED_WORDS and not m.failed():
                    share = np.concatenate([[1.0], m.characters / m.characters.sum(), m.common / max(1.0, m.common.sum())])
                    totals[lang] = totals.get(lang, 0) + share
        rows = [(lang, k, float(v)) for lang, t in totals.items() for k, v in enumerate(t)]
        yield pa.RecordBatch.from_pylist([dict(zip(("lang", "bin", "share"), r)) for r in rows], pa.schema([("lang", pa.string()), ("bin", pa.int32()), ("share", pa.float64())]))

    given = docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text"), docs[lang_col].alias("lang"))
    sums = given.mapInArrow(add_up, "lang string, bin int, share double").groupBy("lang", "bin").agg(F.sum("share").alias("share"))
    profiles = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bin", "share"))).alias("bins"))
    out = {}
    for r in profiles.where(F.get("bins", F.lit(0))["share"] >= MIN_DOCUMENTS).collect():  # bin 0 counts documents
        shares = np.array([b.share for b in r.bins[1:]])
        out[r.lang] = shares[:N_CLASSES], shares[N_CLASSES:]
    return out


def distances(m: Measures, profile) -> tuple[float, float]:
    """Distances of a text's character classes and common words from its
    language.  Without common words to look at, the first stands for both."""
    if profile is None:
        return 0.0, 0.0
    characters = js_distance(m.characters, profile[0])
    return characters, js_distance(m.common, profile[1]) if len(profile[1]) > 1 else characters


def passes(m: Measures, profile) -> bool:
    """Whether a text is kept: within the limits and near its language."""
    if m.failed():
        return False
    return m.n_words < MIN_JUDGED_WORDS or sum(distances(m, profile)) <= MOST_DISTANCE + SHORT_TEXT / m.n_words**0.5


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row of docs: id_col, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, character_distance, word_distance, kept.

    A null text has no words and fails for shortness.  Where a language is null
    or too rare for a profile, the distances are 0 and only the limits count.
    Repeated rows each give a row.
    """
    profiles = language_profiles(docs, text_col, lang_col)
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches):
        for b in batches:
            rows = []
            for text, lang in zip(b.column("text").to_pylist(), b.column("lang").to_pylist()):
                m, profile = measure(text, lang), profiles.get(lang)
                rows.append([*(getattr(m, f) for f in fields), m.failed(), *distances(m, profile), passes(m, profile)])
            columns = list(zip(*rows)) if rows else [()] * 9
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([b.column("id"), *map(pa.array, columns, kinds)], ["id", *fields, "base_failed", "character_distance", "word_distance", "kept"])

    given = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), docs[lang_col].alias("lang"))
    kind = given.schema["id"].dataType.simpleString()
    longs = ", ".join(f"{f} long" for f in fields)
    out = given.mapInArrow(judge, f"id {kind}, {longs}, base_failed boolean, character_distance double, word_distance double, kept boolean")
    return out.withColumnRenamed("id", id_col)


def keep_good_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of docs that pass, with all their columns.  Null and empty texts
    are too short and go; repeated rows stay or go together."""
    profiles = language_profiles(docs, text_col, lang_col)

    def keep(batches):
        for b in batches:
            pairs = zip(b.column(text_col).to_pylist(), b.column(lang_col).to_pylist())
            yield b.filter(pa.array([passes(measure(text or "", lang), profiles.get(lang)) for text, lang in pairs], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
