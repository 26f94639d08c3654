"""The operators applied to whole tables: functions of a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import codes, decontaminate, html, packing, passages, personal, quality, secrets, shards, simhash, toxicity, urls
from tidewater.llm.store import saved


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that each document keeps once passages of 50 words from earlier documents are cut."""
    kept = passages.remove_repeated_passages(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that each document repeats, and how many of its words they cover."""
    found = decontaminate.match_test_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def base_failed() -> Column:
    """Too few words, or more than three tenths of them in repeated windows."""
    return F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's counts, and whether it is kept as training text."""
    measured = saved(quality.measure(_table(spark, sf_dir, "documents").select("doc_id", "text")).withColumn("doc_id", F.col("row.doc_id")).drop("row"), "measured")
    judged = quality.judge_quality(measured).withColumn("base_failed", base_failed())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt into 16 shards of nearly equal bytes."""
    dealt = shards.deal_into_shards(_table(spark, sf_dir, "documents"), shards=16)
    checksum = F.crc32(F.coalesce("row.text", F.lit("")).cast("binary"))
    return dealt.select("row.doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of a document lies in the packed sequences of 2048 tokens, and the checksum of its tokens there."""
    made = packing.sequences(packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file()))
    tokens = F.expr("substring(ids, cast(4 * offset + 1 as int), cast(4 * length as int))")
    return made.select("sequence_id", "ids", F.inline("pieces")).select("doc_id", "piece", "start", "length", F.crc32(tokens).alias("ids_crc32"), "sequence_id", "offset")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_main_text(_table(spark, sf_dir, "pages")).select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


#: Hosts and folders that are left out of the crawl or explicitly kept in it.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides."""
    rules = spark.createDataFrame([*URL_RULES.items()], "rule string, verdict string")
    return urls.judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return secrets.find_secrets(_table(spark, sf_dir, "documents"), secrets.train(spark), path_col="source")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document has e-mail and IP addresses, card and phone numbers."""
    found = personal.find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = (F.expr(f"cast(size(filter(spans, s -> s.fixed and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in personal.KINDS)
    return found.select("row.doc_id", *counts, _sha256(listed(fixed)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector in 16 bytes, with what that loses for it and for all vectors of its label."""
    coded, books = codes.compress_vectors(_table(spark, sf_dir, "embeddings"))
    checksum = F.lit(codes.books_checksum(books)).alias("codebooks_sha256")
    return coded.select("row.vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", checksum)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels; the others are held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score_toxicity(_table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "labels").filter(~held_out))
    return scored.select("row.doc_id", "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
