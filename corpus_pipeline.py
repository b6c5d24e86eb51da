"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (spark, docs, sf_dir); what it returns is written
as Parquet and read again as the next one's docs.
"""

from pyspark.sql import DataFrame, SparkSession

from seastate.llm.decontamination import remove_benchmark_text
from seastate.llm.line_dedup import remove_duplicate_lines
from seastate.llm.near_duplicates import keep_one_of_each
from seastate.llm.packing import pack_documents
from seastate.llm.quality_rules import keep_good_documents
from seastate.llm.tokens import tokenizer_json
from seastate.session import work_dir, write_and_read


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat elsewhere."""
    return remove_duplicate_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the text of benchmark items."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), work_dir(spark, name.replace(" ", "-")))
    return docs
