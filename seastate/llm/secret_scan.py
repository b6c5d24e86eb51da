"""Secrets in texts: exact formats, and spans tagged by a random field.

Three formats always count: values assigned to credential words, access key
ids, and long hexadecimal strings.  A conditional random field learns from
those what secrets and their surroundings look like and tags further ones.
So that it looks beyond the exact formats, it also sees every learned place
with made-up values of other alphabets under other names, and with plain words,
which are none.
"""

import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm import tagger
from seastate.llm.tagger import BEGIN, INSIDE, OUT, TOKEN, Tagger, Words

EXACT = {
    "assign": re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
TAGGED = "tagged"
KINDS = (*EXACT, TAGGED)
SHORTEST_VALUE = 8
# Words that a credential is assigned to, for made-up examples.
NAMES = ("credential", "key", "passphrase", "private_key", "pwd", "bearer", "auth", "access_key", "client_secret")
SIGNS = ("=", ":", ">", "is", "-")

SAMPLE_DOCUMENTS = 20_000  # the tagger learns from about so many documents at most,
SAMPLE_WINDOWS = 2_500  # and from at most so many stretches with secrets and as many without
WINDOW = 48  # tokens in a stretch
VARIANTS = 1_500  # made-up variants of stretches with secrets, about
_GROUP = 1 << 20  # characters tagged together
_WORDS = 300_000  # words a task remembers before it starts afresh


def exact_spans(text: str) -> list[tuple[int, str, int, int]]:
    """(start, kind, end, start of the value) of the exact formats, by start,
    then kind.  Places count code points, ends are exclusive."""
    found = []
    for kind, pattern in EXACT.items():
        if kind == "assign":
            held = ((m, m.start(2)) for m in pattern.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE)
        else:
            held = ((m, m.start()) for m in pattern.finditer(text))
        found += ((m.start(), kind, m.end(), value) for m, value in held)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def labelled(text: str) -> tuple[list[str], list[int]]:
    """Tokens of text, and their tags by the exact formats."""
    values = sorted((value, end) for _, _, end, value in exact_spans(text))
    tokens, tags, k, inside = [], [], 0, False
    for m in TOKEN.finditer(text):
        while k < len(values) and values[k][1] <= m.start():
            k, inside = k + 1, False
        hit = k < len(values) and m.end() > values[k][0]
        tokens.append(m[0])
        tags.append((INSIDE if inside else BEGIN) if hit else OUT)
        inside = hit
    return tokens, tags


def windows_of(texts: list[str], words: Words):
    """Stretches of WINDOW tokens as (tokens, tags, kind of file, whether it has
    a secret): all that have one, and one other of each text."""
    known = []
    for text in texts:
        tokens, tags = labelled(text)
        known.append((text, tokens, tags, np.array([words.codes[t] for t in tokens], np.int64)))
    words.learn()
    for text, tokens, tags, codes in known:
        starts = range(0, len(tokens), WINDOW)
        plain = random.Random(len(text)).choice(starts) if tokens else None
        for at in starts:
            own = tags[at : at + WINDOW]
            if any(own) or at == plain:
                yield tokens[at : at + WINDOW], own, words.file_kind(codes), any(own)


def _windows(batches):
    words, kinds = Words(), (pa.list_(pa.string()), pa.list_(pa.int32()), pa.int32(), pa.bool_())
    for b in batches:
        rows = [w for group in _grouped(b.column("text").to_pylist()) for w in windows_of(group, words)]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["tokens", "tags", "file", "secret"])


def _made_up(r: random.Random) -> str:
    letters = r.choice((string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits, "0123456789abcdef"))
    return "".join(r.choices(letters, k=r.randint(16, 64)))


def varied(tokens: list[str], tags: list[int], r: random.Random) -> list[tuple[list[str], list[int]]]:
    """A stretch with a secret, once with made-up values and names in place of
    its own, and once with plain words for values, which makes it one without."""
    words = [t for t, tag in zip(tokens, tags) if tag == OUT and t.isalpha()] or ["none"]
    named = re.compile(r"(?ai)password|passwd|secret|token|api_?key")
    name, sign = r.choice(NAMES), r.choice(SIGNS)
    other, plain = [], []
    for t, tag in zip(tokens, tags):
        other.append(_made_up(r) if tag else name if named.fullmatch(t) else sign if t in "=:" else t)
        plain.append(r.choice(("", "_", "-")).join(r.choices(words, k=r.randint(1, 3))) if tag else t)
    return [(other, tags), (plain, [OUT] * len(tags))]


def learn_tagger(texts: DataFrame) -> Tagger | None:
    """A tagger fitted on a bounded sample of texts (a column text, no nulls);
    None if the sample has no secret."""
    total = texts.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(total, 1))
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    windows = sample.mapInArrow(_windows, "tokens array<string>, tags array<int>, file int, secret boolean")
    order = F.xxhash64("tokens")
    rows = []
    for secret in (True, False):
        rows += windows.where(F.col("secret") == secret).withColumn("order", order).orderBy("order").limit(SAMPLE_WINDOWS).collect()
    return fitted([(r.tokens, r.tags, r.file) for r in rows])


def fitted(windows: list[tuple[list[str], list[int], int]]) -> Tagger | None:
    """A tagger for windows of (tokens, tags, kind of file)."""
    if not any(any(tags) for _, tags, _ in windows):
        return None
    r, words, rows, files = random.Random(7), Words(), [], []
    times = 1 + VARIANTS // sum(any(tags) for _, tags, _ in windows)
    for tokens, tags, file in windows:
        more = [v for _ in range(times if any(tags) else 0) for v in varied(tokens, tags, r)]
        for t, g in [(tokens, tags), *more]:
            rows.append(([words.codes[w] for w in t] + [0] * (WINDOW - len(t)), g + [OUT] * (WINDOW - len(g))))
            files.append(file)
    out = Tagger()
    out.fit(np.array([c for c, _ in rows]), np.array([g for _, g in rows]), np.array(files), words.learn())
    return out


class Scanner:
    """Tags texts with a fitted tagger; remembers what words add to scores."""

    def __init__(self, model: Tagger):
        self.model = model
        self.forget()

    def forget(self):
        self.words, self.tables = Words(), np.zeros((len(tagger.NEAR), 0, 2))

    def _learn(self):
        known = self.tables.shape[1]
        forms = self.words.learn()
        if len(forms) > known:
            self.tables = np.concatenate([self.tables, self.model.tables(forms[known:])], axis=1)

    def tagged(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """(start, end) of the tagged spans of each text."""
        if len(self.words.codes) > _WORDS:
            self.forget()
        codes = [self.words.of(t) for t in texts]
        self._learn()
        gap = np.zeros(max(map(abs, tagger.NEAR)), np.int64)
        files = [self.words.file_kind(c) for c in codes]
        joined = np.concatenate([x for c in codes for x in (c, gap)])
        kinds = np.repeat(files, [len(c) + len(gap) for c in codes])
        scores = self.model.scores(joined, self.tables, kinds)
        scores[joined == 0] = -np.inf
        tags, at, out = self.model.decode(scores), 0, []
        for text, c in zip(texts, codes):
            own = tags[at : at + len(c)]
            out.append(_spans(text, own) if own.any() else [])
            at += len(c) + len(gap)
        return out


def _spans(text: str, tags: np.ndarray) -> list[tuple[int, int]]:
    spans, before = [], OUT
    for m, tag in zip(TOKEN.finditer(text), tags.tolist()):
        if tag == INSIDE and before != OUT:
            spans[-1] = (spans[-1][0], m.end())
        elif tag != OUT:
            spans.append(m.span())
        before = tag
    return spans


def _grouped(texts: list[str]):
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id_col, base and spans, both arrays of struct<start,
    kind, end> in order; ends are exclusive, places count code points.  base
    holds the exact formats alone, spans also what the tagger adds outside of
    them.

    A null or empty text has no spans; repeated rows each give a row; a corpus
    whose sample has no secret to learn from gets the exact formats only.
    """
    given = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    model = learn_tagger(given.select("text"))
    found = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def scan(batches):
        scanner = model and Scanner(model)
        for b in batches:
            base, spans = [], []
            for group in _grouped(b.column("text").to_pylist()):
                for text, more in zip(group, scanner.tagged(group) if scanner else [[]] * len(group)):
                    exact = [(start, kind, end) for start, kind, end, _ in exact_spans(text)]
                    new = [(a, TAGGED, z) for a, z in more if all(end <= a or z <= start for start, _, end in exact)]
                    base.append(exact)
                    spans.append(sorted(exact + new, key=lambda s: (s[0], KINDS.index(s[1]))))
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(base, found), pa.array(spans, found)], ["id", "base", "spans"])

    kind, spans = given.schema["id"].dataType.simpleString(), "array<struct<start: int, kind: string, end: int>>"
    return given.mapInArrow(scan, f"id {kind}, base {spans}, spans {spans}").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in EXACT]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
