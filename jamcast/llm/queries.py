"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcast.llm import alignment, decontamination, divergence, extraction, language, packing, repeats, repetition, reputation, secrets, simhash, toxicity, warc
from jamcast.session import run_folder

URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A page's url ends in the number of the document it shows, whose labels are its outcome."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    shown = pages.select("page_id", number.try_cast("long").alias("doc_id"))
    labels = read(spark, data_dir, "labels")
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality").isNotNull() | F.col("toxic").isNotNull(), 0)
    outcomes = shown.join(labels.select("doc_id", bad.alias("bad")), "doc_id").groupBy("page_id").agg(F.max("bad").alias("bad"))
    return reputation.judge_urls(pages, outcomes, URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return secrets.scan_secrets(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted on three quarters of the documents; the others are marked as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read(spark, data_dir, "documents")
    model = language.fit_language_filter(documents.filter(~held_out))
    predicted = language.identify_language(documents, model)
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def severity_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.SeverityModel:
    """The labels only say whether a text is toxic; its words say how much."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return toxicity.fit_severity(documents, labels, graded=False)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read(spark, data_dir, "documents")
    return toxicity.grade_severity(documents, severity_model(spark, documents, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return simhash.near_duplicates(read(spark, data_dir, "documents"))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    left = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repetition.repetition_rules(read(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """A byte-level and a sentencepiece tokenizer side by side: where they agree, and how usual their pairs are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_documents(read(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    stored = alignment.stored_alignment(aligned.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
                                                       digest, "link_first", "link_second", "link_times"))
    return alignment.score_links(stored, alignment.link_counts(stored))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC archives and read back from them."""
    path = run_folder(spark, "warc")
    warc.write_archives(read(spark, data_dir, "pages"), path, "2024-01-01T00:00:00Z")
    records = warc.read_archives(spark, path).filter("problem IS NULL")
    return records.select(warc.page_number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_number("refers_to").alias("refers_to"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return divergence.audit_sources(read(spark, data_dir, "documents"))
