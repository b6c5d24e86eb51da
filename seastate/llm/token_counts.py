"""Token counts of whole texts.

Arrow batches come in balanced by bytes; long texts are split at safe
boundaries, the pieces encoded in batches, and only lengths leave Python.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.tokens import PieceCache, segments, tokenizer_json, word_pieces

GROUP_CHARS = 1 << 20  # characters encoded together


def _grouped(texts, most):
    """(text number, part) pairs in groups of about `most` characters."""
    group, size = [], 0
    for k, text in enumerate(texts):
        for part in segments(text, most):
            group.append((k, part))
            size += len(part)
            if size >= most:
                yield group
                group, size = [], 0
    if group:
        yield group


def text_lengths(texts: list[str], cache: PieceCache, most: int = GROUP_CHARS) -> list[int]:
    """Number of tokens of each text."""
    out = [0] * len(texts)
    for group in _grouped(texts, most):
        lengths = cache.of([word_pieces(part) for _, part in group])
        for (k, _), n in zip(group, lengths):
            out[k] += sum(n)
    return out


def count_tokens(docs: DataFrame, spec: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: id_col, n_bytes (UTF-8), n_tokens and
    over_limit (n_tokens > limit).  A null text counts as empty: no bytes, no
    tokens.  Repeated rows each give a row; other columns are not read.
    """

    def count(batches):
        cache = PieceCache(spec, len)
        for b in batches:
            texts = b.column(1).to_pylist()
            n = pa.array(text_lengths(texts, cache), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), n], ["id", "n_bytes", "n_tokens"])

    given = docs.select(
        docs[id_col].alias("id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
        F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long").alias("n_bytes"),
    )
    kind = given.schema["id"].dataType.simpleString()
    out = given.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return out.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level vocabulary, with those
    over 512 tokens marked: what a corpus costs to train on."""
    spec = tokenizer_json("byte_bpe_50k.json", tokenizer_dir)
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), spec, 512)
