"""Five-stage pipeline that converts raw documents into token files for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents`,
`labels` and `benchmark`. Every stage except the last preserves the input columns.

Usage: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratebook.llm import settings
from ratebook.llm.decontamination import drop_contaminated
from ratebook.llm.mixing import mix_documents
from ratebook.llm.quality import filter_by_quality, train_quality_model
from ratebook.llm.queries import encode_and_verify
from ratebook.llm.simhash import drop_near_duplicates
from ratebook.session import build_session
from ratebook.sources.scratch import Scratch, discard_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Texts are scored without truncation, and null is treated as empty. Duplicate rows are either
    all kept or all dropped. Empty input produces empty output.
    """
    labels = settings.read_training_labels(
        spark, sf_dir, "quality", settings.QUALITY_HOLDOUT
    )
    return filter_by_quality(
        docs, train_quality_model(docs, labels), settings.MIN_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates.

    Duplicate rows collapse to one, all texts without words form one cluster, and rows with a null
    ID are dropped. Texts are fingerprinted without truncation. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, **settings.SIMHASH_PARAMS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Empty and null texts never match.

    Texts are scanned without truncation. Duplicate rows are either all kept or all dropped.
    Empty input produces empty output.
    """
    benchmark = settings.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, settings.BENCHMARK_WINDOW_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words.

    Upsampled documents keep their IDs. Null counts as its own source, and texts without words
    are dropped. Long texts are not truncated, and duplicate rows are counted separately.
    Empty input produces empty output.
    """
    return mix_documents(docs, **settings.MIX_PARAMS)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each document's position, length and checksum.

    Every row is written, including duplicates. Empty or null text encodes to just the end token.
    Texts are encoded without truncation. Empty input produces files with no documents.
    """
    return encode_and_verify(docs, output)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result.

    Token files are written to the new directory `output`, which defaults to a location under the
    cluster's shared directory.
    """
    docs = settings.read_corpus_table(spark, sf_dir)
    *preprocessing_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in preprocessing_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, output)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description="From raw documents to token files.")
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    options = parser.parse_args()
    spark = build_session("corpus-pipeline")
    manifest_df = run(spark, options.data_dir, options.output)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
    discard_scratch(spark)


if __name__ == "__main__":
    main()
