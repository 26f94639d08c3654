"""From raw documents to packed training sequences.

Five stages run one after another over the whole ``documents`` table. Each gets what the
one before kept, and its result is written before the next starts, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, packing, personal, quality, queries, simhash
from tidewater.llm.store import saved


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and those too short or repetitive."""
    judged = quality.judge_quality(quality.measure(docs))
    return judged.filter(~queries.base_failed() & (F.col("p_good") >= 0.5)).select(*(F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows with one id are one document."""
    groups = simhash.near_duplicate_groups(docs, shingle=3, radius=3)
    others = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what documents share with benchmark items."""
    return _with_length(decontaminate.remove_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_length(personal.mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and put them together in sequences of 2048 tokens."""
    return packing.sequences(packing.pack_documents(docs, queries.tokenizer_file()))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
