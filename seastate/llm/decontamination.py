"""Benchmark text in training documents, found with a suffix automaton.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  A generalised suffix automaton holds every run of words of the test
items.  Each document streams through it once, which gives at every word the
longest run ending there that some item contains.  Runs that reach the span
limit (or hold a whole shorter item) are hits.
"""

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.names import unused_name
from seastate.session import work_dir, write_and_read

SPAN_WORDS = 10
MOST_COVERAGE = 0.5  # documents with a larger share of hit words go as a whole
BLOCK_WORDS = 100_000  # item words in one automaton; more items take more passes

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_WORDS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str) -> list[bytes]:
    """The words of a text, as UTF-8 with A-Z in lower case."""
    return text.encode().lower().translate(_TO_WORDS).split()


@dataclass
class Automaton:
    """Suffix automaton of several word sequences; state 0 is the empty run."""

    span: int
    vocabulary: dict = field(default_factory=dict)
    steps: list = field(default_factory=lambda: [{}])
    link: list = field(default_factory=lambda: [-1])
    longest: list = field(default_factory=lambda: [0])
    items: dict = field(default_factory=dict)  # state of a full span -> item ids
    whole: dict = field(default_factory=dict)  # state -> [(words, item id)] of short items
    near_whole: list = field(default_factory=list)  # a suffix of the state's runs is a short item

    def _state(self, steps, link, longest):
        self.steps.append(steps)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.steps) - 1

    def _split(self, at, word, to):
        """The state of at's longest run and word, cut out of `to` if need be."""
        if self.longest[to] == self.longest[at] + 1:
            return to
        clone = self._state(dict(self.steps[to]), self.link[to], self.longest[at] + 1)
        self.link[to] = clone
        while at >= 0 and self.steps[at].get(word) == to:
            self.steps[at][word] = clone
            at = self.link[at]
        return clone

    def _extend(self, last, word):
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new, at = self._state({}, 0, self.longest[last] + 1), last
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word, self.steps[at][word])
        return new

    @classmethod
    def of(cls, items: list[tuple[str, list[bytes]]], span: int) -> "Automaton":
        a = cls(span)
        coded = [(i, [a.vocabulary.setdefault(w, len(a.vocabulary)) for w in words]) for i, words in items if words]
        for _, codes in coded:
            last = 0
            for c in codes:
                last = a._extend(last, c)
        for item, codes in coded:
            at = 0
            for n, c in enumerate(codes, 1):
                at = a.steps[at][c]
                if n >= span:
                    at = a.of_span(at)
                    a.items.setdefault(at, set()).add(item)
            if len(codes) < span:
                a.whole.setdefault(at, []).append((len(codes), item))
        a.near_whole = [None] * len(a.steps)
        for s in sorted(range(len(a.steps)), key=a.longest.__getitem__):
            a.near_whole[s] = s in a.whole or (s > 0 and a.near_whole[a.link[s]])
        return a

    def of_span(self, at):
        """The state that holds the last `span` words of at's runs."""
        while self.longest[self.link[at]] >= self.span:
            at = self.link[at]
        return at

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged [first, end) word spans that items contain, and those items."""
        steps, link, longest, near = self.steps, self.link, self.longest, self.near_whole
        spans, items, at, run = [], set(), 0, 0
        for n, c in enumerate(map(self.vocabulary.get, words), 1):
            if c is None:
                at = run = 0
                continue
            to = steps[at].get(c)
            while to is None and at:
                at = link[at]
                run = longest[at]
                to = steps[at].get(c)
            at, run = to, run + 1
            back = 0
            if run >= self.span:
                items |= self.items[self.of_span(at)]
                back = self.span
            if near[at]:
                s = at
                while s > 0:
                    for size, item in self.whole.get(s, ()):
                        if size <= run:
                            items.add(item)
                            back = max(back, size)
                    s = link[s]
            if back:
                first = n - back
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, n])
        return spans, items


def item_blocks(items: DataFrame, id_col: str, text_col: str):
    """Items with their words, in blocks of about BLOCK_WORDS words; the
    session holds one block at a time, however many items there are."""
    block, size = [], 0
    for r in items.select(F.coalesce(items[id_col].cast("string"), F.lit("")), items[text_col]).toLocalIterator():
        words = words_of(r[1] or "")
        block.append((r[0], words))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _each_block(df, items, span, step, id_col, text_col):
    """step(df, automaton) for every block of items, one after the other;
    what lies between two passes is stored, so a task holds one automaton."""
    spark, first = df.sparkSession, True
    for block in item_blocks(items, id_col, text_col):
        if not first:
            df = write_and_read(df, work_dir(spark, "overlap"))
        df, first = step(df, Automaton.of(block, span)), False
    return df


def find_overlaps(docs: DataFrame, items: DataFrame, span: int = SPAN_WORDS, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of docs: id_col, n_words, spans (merged [first, end) word
    positions that lie in a run of `span` words of an item, or in a whole
    shorter item) and items (their ids as strings, each once).

    A null or empty text has no words and no spans.  Items without words
    match nothing; without items no document has spans.  Repeated rows each
    give a row.
    """
    span_type = "array<struct<first: int, end: int>>"
    given = docs.select(
        docs[id_col].alias("id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        F.lit(None).cast("long").alias("n_words"),
        F.array().cast(span_type).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )

    def step(df, automaton):
        def track(batches):
            for b in batches:
                counts, spans, found = [], [], []
                earlier = zip(b.column("spans").to_pylist(), b.column("items").to_pylist())
                for text, (old, names) in zip(b.column("text").to_pylist(), earlier):
                    words = words_of(text)
                    new, items = automaton.hits(words)
                    counts.append(len(words))
                    spans.append(_merged([*([s["first"], s["end"]] for s in old), *new]))
                    found.append(sorted(items.union(names)))
                own = [pa.array(counts, pa.int64()), pa.array([[{"first": x, "end": y} for x, y in s] for s in spans], b.schema.field("spans").type), pa.array(found, b.schema.field("items").type)]
                yield pa.RecordBatch.from_arrays([b.column("id"), b.column("text"), *own], ["id", "text", "n_words", "spans", "items"])

        return df.mapInArrow(track, df.schema)

    if items.isEmpty():
        items = items.sparkSession.createDataFrame([("", "")], f"{item_id_col} string, {item_text_col} string")
    out = _each_block(given, items, span, step, item_id_col, item_text_col)
    return out.select(F.col("id").alias(id_col), "n_words", "spans", "items")


def _merged(spans):
    out = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([first, end])
    return out


def without_spans(text: str, spans: list[list[int]]) -> str:
    """The text without the given word spans."""
    data, out, at = text.encode(), [], 0
    places = [m.span() for m in _WORD.finditer(data)]
    for first, end in spans:
        out.append(data[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*out, data[at:]]).decode()


def remove_benchmark_text(docs: DataFrame, items: DataFrame, span: int = SPAN_WORDS, most_coverage: float = MOST_COVERAGE, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """docs without the spans they share with test items.

    Documents whose hit words exceed most_coverage of all their words are
    left out; all others keep every column, and documents without a hit keep
    their text as it is, null included.  The spans of all items are gathered on
    the unchanged text first, so the result does not depend on their order.
    """

    def step(df, automaton):
        def track(batches):
            for b in batches:
                k = b.schema.get_field_index(spans_col)
                spans = []
                for text, old in zip(b.column(text_col).to_pylist(), b.column(k).to_pylist()):
                    new, _ = automaton.hits(words_of(text or ""))
                    spans.append(_merged([*([s["first"], s["end"]] for s in old), *new]))
                yield b.set_column(k, b.schema.field(k), pa.array([[{"first": x, "end": y} for x, y in s] for s in spans], b.schema.field(k).type))

        return df.mapInArrow(track, df.schema)

    def clean(batches):
        for b in batches:
            texts, kept = [], []
            for text, found in zip(b.column(text_col).to_pylist(), b.column(spans_col).to_pylist()):
                spans = [[s["first"], s["end"]] for s in found]
                kept.append(not spans or sum(y - x for x, y in spans) <= most_coverage * len(words_of(text)))
                texts.append(without_spans(text, spans) if spans and kept[-1] else text)
            k = b.schema.get_field_index(text_col)
            cut = b.set_column(k, b.schema.field(k), pa.array(texts, b.schema.field(k).type))
            yield cut.filter(pa.array(kept, pa.bool_())).select(columns)

    columns, schema, spans_col = docs.columns, docs.schema, unused_name(docs, "spans")
    given = docs.withColumn(spans_col, F.array().cast("array<struct<first: int, end: int>>"))
    return _each_block(given, items, span, step, item_id_col, item_text_col).mapInArrow(clean, schema)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold text of which benchmark items, and how much."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    found = find_overlaps(docs, items)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
