"""Near-duplicate documents by MinHash with an inverted join on coordinates.

1. A document is its set of 5-word shingles.  Documents with equal sets are
   one text from here on, however many copies there are.
2. A text is posted under pairs of a signature coordinate and its value.
   Values that no other text has are left out, and a text with fewer than
   MATCHES shared ones has no partner.  Of the others only the rarest are
   posted: two texts that collide MATCHES times must do so among them, and the
   MATCHES - 1 longest lists of each text need no merging.
3. Pairs that collide in MATCHES coordinates are confirmed on the full sets.
   Groups are the connected components of the confirmed links.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.similar_groups import meeting_texts, similar_groups
from seastate.session import work_dir, write_and_read

WORDS = 5
SIMILARITY = 0.75
SIGNATURE = 64
MATCHES = 28  # a pair at the similarity limit agrees in fewer once in 10^8 times

_RANDOM = np.random.default_rng(7)
_PLACE = _RANDOM.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _RANDOM.integers(1, 1 << 63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)
_MASK = _RANDOM.integers(1, 1 << 63, SIGNATURE, np.uint64)
_KNOWN_WORDS = 500_000  # word hashes a task remembers before it starts afresh


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes."""

    def __init__(self):
        self.known: dict = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        for w in set(words).difference(self.known):
            self.known[w] = xxhash.xxh3_64_intdigest(w)
        h = np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))
        n = len(h) - WORDS + 1
        if not len(h):
            return h
        if n < 1:  # fewer words: the whole sequence is one shingle
            return _mixed(np.sum(h * _PLACE[: len(h)], keepdims=True) + np.uint64(len(h)))
        total = h[:n] * _PLACE[0]
        for k in range(1, WORDS):
            total += h[k : k + n] * _PLACE[k]
        return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash over a set."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096, None]
        low = np.minimum(low, ((part ^ _MASK) * _FACTOR).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, copy (hash of the text), n_shingles, set_id (equal for equal sets,
    null for empty ones) and signature of every row."""

    def sketch(batches):
        shingles = Shingler()
        for b in batches:
            sets = [shingles(t) for t in b.column(1).to_pylist()]
            own = [pa.array([len(s) for s in sets], pa.int64()), pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()), pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), *own], ["id", "copy", "n_shingles", "set_id", "signature"])

    given = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("copy"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(sketch, f"id {kind}, copy long, n_shingles long, set_id binary, signature array<int>")


def full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id and shingles of the texts in wanted (set_id, and the id and copy
    of one document each).  Ids may be null or repeated."""

    def read(batches):
        shingles = Shingler()
        for b in batches:
            sets = [shingles(t).view(np.int64) for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("set_id"), pa.array(sets, pa.list_(pa.int64()))], ["set_id", "shingles"])

    same = (F.xxhash64(docs["text"]) == wanted["copy"]) & docs["id"].eqNullSafe(wanted["id"])
    read_once = docs.join(wanted, same).select("set_id", "text").mapInArrow(read, "set_id binary, shingles array<long>")
    return read_once.dropDuplicates(["set_id"])  # a row may be repeated


def sorted_sets(column: pa.Array) -> list[np.ndarray]:
    """The sets in a column of full_sets."""
    return np.split(column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy())[:-1])


def rarest_values(texts: DataFrame) -> DataFrame:
    """set_id, signature, rarest (the places and values that the text is posted
    under: its rarest shared ones) and posted (a bit for each such place)."""
    values = texts.select("set_id", F.posexplode("signature").alias("place", "value"))
    shared = values.groupBy("place", "value").agg(F.count("*").alias("texts")).where("texts > 1")
    own = values.join(shared, ["place", "value"]).groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("texts", "place", "value"))).alias("own"))
    rarest = own.where(F.size("own") >= MATCHES).select("set_id", F.slice("own", F.lit(1), F.size("own") - (MATCHES - 1)).alias("rarest"))
    posted = F.aggregate("rarest", F.lit(0).cast("long"), lambda bits, v: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), v["place"])))
    return texts.select("set_id", "signature").join(rarest.withColumn("posted", posted), "set_id")


def document_groups(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id_col, copy, n_shingles, component_id (smallest id
    that links of at least `similarity` lead to, its own included) and kept
    (whether that is its own id).

    A null, empty or blank text has no shingles, is linked with nothing and
    kept.  Repeated rows are copies with one id: all are kept here.  A null id
    is never a component's id unless the whole component has none.
    """
    spark = docs.sparkSession
    store = lambda df, name: write_and_read(df, work_dir(spark, name))
    rows = store(sketches(docs, id_col, text_col), "sketches")
    texts = store(rows.where("set_id is not null").dropDuplicates(["set_id"]), "texts")
    given = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    signed = store(rarest_values(texts), "postings")
    posts = signed.select("set_id", F.explode("rarest").alias("v")).select("set_id", "v.place", "v.value")
    met = store(meeting_texts(posts, signed.drop("rarest"), MATCHES), "met")
    one = rows.join(met.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min(F.struct("id", "copy")).alias("one"))
    sets = full_sets(given, one.select("set_id", "one.id", "one.copy")).withColumnRenamed("shingles", "content")
    roots = similar_groups(met, sets, sorted_sets, MATCHES, similarity).withColumnRenamed("node", "set_id")
    ids = rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("least"))
    groups = ids.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "root").select("set_id", "component_id")
    out = rows.drop("signature").join(groups, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), "copy", "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs without near-duplicates: of every group the document with the
    smallest id stays, with all its columns.  Rows with the same id and text
    are one document and stay or go together.
    """
    gone = document_groups(docs, similarity, id_col, text_col).where("not kept").select(F.col(id_col).alias("_gone"), "copy").distinct()
    same = docs[id_col].eqNullSafe(gone["_gone"]) & (F.xxhash64(docs[text_col]) == gone["copy"])
    return docs.join(gone, same, "left_anti")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each to keep."""
    return document_groups(spark.read.parquet(f"{root}/documents.parquet")).drop("copy")
