"""Named corpus queries. Each applies one operator to the full `documents` table in an input directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tallyhouse.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_model,
    licenses,
    pii,
    repeats,
    stages,
    token_counts,
    toxicity,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.tables import assign_fold, read_table

# The license report lists all licenses, but only reports counts and positions for these notices.
_COUNTED_NOTICES = "mit license", "apache license", "general public license"


def packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sequences with their length bucket and training batch assignment."""
    return stages.pack_batches(spark, read_table(spark, sf_dir, "documents"), sf_dir)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and maximum question and answer overlap."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    metrics = "score", "question_overlap", "answer_overlap"
    return decontamination.flag_documents(docs, items).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        array_join("leaks.item_id", ",").alias("items"),
        *(zeroifnull(array_max(f"leaks.{metric}")).alias(metric) for metric in metrics),
    )


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, restrictiveness score and the positions of MIT, Apache or GPL notices."""
    findings_df = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    counted_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*_COUNTED_NOTICES)
    )
    return findings_df.withColumn("counted", counted_notices).select(
        "doc_id",
        "n_words",
        size("counted").cast("bigint").alias("n_base"),
        array_min("counted.word").alias("first_word"),
        array_max("counted.word").alias("last_word"),
        array_join(sort_array(array_distinct("counted.license")), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
        "terms",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability. One fifth of the labels are held out for model evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    return toxicity.score(
        docs, stages.train_toxicity_model(spark, docs, sf_dir)
    ).select(
        "doc_id",
        stages.label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_word",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those confirmed by format alone."""

    def format_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_certain_spans(pii_type: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    spans_df = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    return spans_df.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a text digest for auditing. Each group keeps its largest ID."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return exact_dedup.find_duplicate_groups(
        docs.withColumn("text_sha256", sha2(text_or_empty(), 256)),
        carry=["text_sha256"],
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components linked by at least 85% Jaccard similarity of four-word shingles."""
    groups = jaccard_join.find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's trigram log10 probability and a unigram baseline, training on 6/7 of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = assign_fold(7) == 2
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_log10").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating passages of 50+ bytes seen in an earlier document."""
    return repeats.remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    return token_counts.count_tokens(
        read_table(spark, sf_dir, "documents"), token_counts.load_vocabulary()
    )
