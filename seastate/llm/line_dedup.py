"""Near-duplicate lines across a corpus, of which one stays.

Lines are compared by character shingles: the SHINGLE characters from every
place, so that one changed letter alters few of them.

1. Every line gives SIGNATURE MinHash values; equal lines fall together.
2. Lines that agree in all ROWS values of one of BANDS keys, and in MATCHES
   values altogether, are candidates.
3. Their full shingle sets are compared exactly.
4. Connected components of the confirmed links and equal lines keep their
   first line, by document and line number; all others go.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.names import unused_name
from seastate.llm.similar_groups import meeting_texts, similar_groups
from seastate.session import work_dir, write_and_read

SHINGLE = 5
SIMILARITY = 0.75
SIGNATURE = 64
BANDS, ROWS = 16, 4  # miss 3 of 1000 pairs at the similarity limit, 1 of 10,000 at 0.8
MATCHES = 32  # a pair at the similarity limit agrees in fewer values 3 times in 10^6
CHARS = 1 << 18  # characters whose shingles a task holds at a time, or one line

# Evenly spread, so that values of one line come from different shingles.
_MASKS = [np.uint32((k + random.Random(k).random()) * (1 << 32) / SIGNATURE) for k in range(SIGNATURE)]
_PLACE = [np.uint64(random.Random(100 + k).getrandbits(64) | 1) for k in range(SHINGLE)]


def _lines(docs: DataFrame) -> DataFrame:
    """id, copy, line_no (from 0), line and set_id (its hash) of all lines but blank ones."""
    lines = docs.select("id", "copy", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("set_id", F.xxhash64("line"))


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of lines that are not empty, line after line, and
    where each line starts.  A line shorter than a shingle is one by itself."""
    full = [line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\0") for line in lines]
    sizes = np.fromiter(map(len, full), np.int64, len(full)) - (SHINGLE - 1)
    codes = np.frombuffer("".join(full).encode("utf-32-le"), np.uint32).astype(np.uint64)
    h = sum(codes[k : len(codes) - SHINGLE + 1 + k] * _PLACE[k] for k in range(SHINGLE))
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    starts = np.cumsum(sizes) - sizes
    # Shingles that cross into the next line are left out.
    own = np.arange(sizes.sum()) + np.repeat(np.arange(len(full)) * (SHINGLE - 1), sizes)
    return (h[own] >> np.uint64(32)).astype(np.uint32), starts


def parts(lines: list[str]):
    """Slices of a list of texts, of about CHARS characters each."""
    at = held = 0
    for k, size in enumerate(map(len, lines)):
        if held and held + size > CHARS:
            yield slice(at, k)
            at, held = k, 0
        held += size
    if held:
        yield slice(at, len(lines))


def signatures(lines: list[str]) -> np.ndarray:
    """One row of SIGNATURE MinHash values per line."""
    rows = [np.empty((0, SIGNATURE), np.uint32)]
    for part in parts(lines):
        h, starts = shingles(lines[part])
        rows.append(np.stack([np.minimum.reduceat(h ^ mask, starts) for mask in _MASKS], axis=1))
    return np.concatenate(rows)


def bands(signed: np.ndarray) -> np.ndarray:
    """One row of BANDS keys per signature, each made of the last bytes of ROWS
    values that lie apart."""
    rows = signed.astype(np.uint8).reshape(-1, ROWS, BANDS).transpose(0, 2, 1)
    return np.ascontiguousarray(rows).view(np.int32).reshape(-1, BANDS)


def line_signatures(texts: DataFrame) -> DataFrame:
    """set_id and signature (the keys of all bands) of texts (set_id, line)."""

    def sign(batches):
        for b in batches:
            keys = pa.array(bands(signatures(b.column("line").to_pylist())).ravel())
            starts = pa.array(np.arange(len(b) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays([b.column("set_id"), pa.ListArray.from_arrays(starts, keys)], ["set_id", "signature"])

    return texts.select("set_id", "line").mapInArrow(sign, "set_id long, signature array<int>")


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted shingle set of every line."""
    out, lines = [], column.to_pylist()
    for part in parts(lines):
        h, starts = shingles(lines[part])
        line = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(starts, append=len(h)))
        values = np.unique((line << np.uint64(32)) | h)
        ends = np.searchsorted(values, np.arange(1, len(starts), dtype=np.uint64) << np.uint64(32))
        out += np.split(values.astype(np.uint32), ends)
    return out


def duplicate_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with lines to remove: id, copy (hash of its text) and
    removed, the numbers of those lines from 0 in order.

    Blank lines stay.  Lines with one 64-bit hash count as equal: among 10^10
    different lines about three pairs do so by chance.  A null or empty text
    has no lines.  Rows with the same id and text are one document, delivered
    again.
    """
    spark = docs.sparkSession
    store = lambda df, name: write_and_read(df, work_dir(spark, name))
    given = docs.select(docs[id_col].alias("id"), text_hash(docs[text_col]).alias("copy"), docs[text_col].alias("text"))
    lines = _lines(given)
    places = store(lines.select("id", "copy", "line_no", "set_id"), "lines")
    # Lines are long: they are signed where they are, and only those that met
    # a partner are read again and moved.
    signed = store(line_signatures(lines).dropDuplicates(["set_id"]), "signatures")
    posts = signed.select("set_id", F.posexplode("signature").alias("place", "value"))
    met = store(meeting_texts(posts, signed.withColumn("posted", F.lit(-1).cast("long")), MATCHES), "met")
    wanted = store(met.select("set_id").distinct(), "wanted")
    texts = lines.select("set_id", F.col("line").alias("content")).join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])
    roots = similar_groups(met, texts, shingle_sets, MATCHES, similarity).withColumnRenamed("node", "set_id")
    grouped = places.join(roots, "set_id", "left").withColumn("group", F.coalesce("root", "set_id"))
    place = F.struct("id", "copy", "line_no")
    first = grouped.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    removed = grouped.join(first, "group").where(~place.eqNullSafe(F.col("first")))
    return removed.groupBy("id", "copy").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def remove_duplicate_lines(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without the lines that near-duplicates elsewhere stand for.

    Every column stays.  Documents of which nothing but white space is left
    are removed; all others stay, with null and empty texts as they are.
    """
    theirs, copy, gone = (unused_name(docs, c) for c in ("line_id", "line_copy", "line_removed"))
    removed = duplicate_lines(docs, similarity, id_col, text_col).toDF(theirs, copy, gone)
    same = docs[id_col].eqNullSafe(removed[theirs]) & (text_hash(docs[text_col]) == removed[copy])
    joined = docs.join(removed, same, "left")
    kept = F.filter(F.split(docs[text_col], "\n", -1), lambda line, k: ~F.array_contains(gone, k))
    text = F.when(F.col(gone).isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    out = joined.select(*(text.alias(c) if c == text_col else docs[c] for c in docs.columns), gone)
    return out.where(F.col(gone).isNull() | F.col(text_col).rlike(r"\S")).drop(gone)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document that repeat a line kept elsewhere."""
    found = duplicate_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.size("removed").cast("long").alias("n_removed"), "removed")
