"""Queries that run each corpus operator on a full table with the production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ratebook.llm import settings
from ratebook.llm.decontamination import find_contamination
from ratebook.llm.embedding_dedup import cluster_embeddings
from ratebook.llm.language_model import score_texts, train_language_model
from ratebook.llm.line_dedup import dedup_lines
from ratebook.llm.mixing import plan_mix
from ratebook.llm.personal_data import BASE_DETECTORS, find_personal_data
from ratebook.llm.quality import score_quality, train_quality_model
from ratebook.llm.settings import read_corpus_table, read_training_labels
from ratebook.llm.simhash import cluster_by_simhash
from ratebook.llm.substring_dedup import remove_repeated_passages
from ratebook.llm.token_files import read_token_files, write_token_files
from ratebook.llm.toxicity import score_toxicity, train_toxicity_model
from ratebook.llm.word_spans import normalize_whitespace, word_count
from ratebook.sources.scratch import new_scratch_path

BENCHMARK_OVERLAP_SQL = (
    files(__package__) / "sql" / "benchmark_overlap.sql"
).read_text()
REPEATED_PASSAGES_SQL = (
    files(__package__) / "sql" / "repeated_passages.sql"
).read_text()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its cluster and whether it is kept."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), settings.MIN_COSINE
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir)
    holdout = settings.QUALITY_HOLDOUT
    model = train_quality_model(
        docs, read_training_labels(spark, data_dir, "quality", holdout)
    )
    return _select_predictions(score_quality(docs, model), holdout)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_corpus_table(spark, data_dir), **settings.SIMHASH_PARAMS
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's likelihood under a language model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = settings.LANGUAGE_MODEL_HOLDOUT.contains_row()
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir)
    holdout = settings.TOXICITY_HOLDOUT
    model = train_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic", holdout)
    )
    return _select_predictions(score_toxicity(docs, model), holdout)


def encoded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token ids to `output` and summarize the files' contents."""
    return encode_and_verify(read_corpus_table(spark, data_dir), output)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document; return each text and what was removed."""
    docs = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id", "text", "length(text) AS before"
    )
    return dedup_lines(docs).selectExpr(
        "doc_id",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "bigint(coalesce(before - length(text), 0)) AS n_removed_chars",
        "array_join(removed_lines, ',') AS removed_lines",
        "text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        docs, benchmark, settings.BENCHMARK_WINDOW_WORDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base detectors."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = plan_mix(read_corpus_table(spark, data_dir), **settings.MIX_PARAMS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier passages, and hash the rest."""
    docs = read_corpus_table(spark, data_dir)
    num_removed = expr(
        "aggregate(removed_spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    return remove_repeated_passages(docs, settings.PASSAGE_WINDOW_WORDS).select(
        "doc_id",
        (word_count("text") + num_removed).alias("n_words"),
        num_removed.alias("n_removed"),
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def encode_and_verify(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    spark = docs.sparkSession
    output_dir = output or new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_dir, settings.get_tokenizer_path(), settings.EOS_TOKEN_ID
    )
    encoded_docs = read_token_files(spark, output_dir)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _select_predictions(
    scored_docs: DataFrame, holdout: settings.HoldoutSplit
) -> DataFrame:
    return scored_docs.select(
        "doc_id",
        holdout.contains_row().alias("held_out"),
        "score",
        (col("score") >= settings.MIN_SCORE).cast("int").alias("predicted"),
    )
