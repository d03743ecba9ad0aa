"""Production settings shared by the predefined queries and the corpus pipeline."""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ratebook.sources.plain import table_path


class HoldoutSplit(NamedTuple):
    """A fold of documents excluded from training and reserved for model evaluation."""

    folds: int
    fold: int

    def contains_row(self) -> Column:
        """Return whether the CRC-32 of `doc_id` as a string maps to this fold; false if null."""
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return (checksum % self.folds).eqNullSafe(self.fold)


QUALITY_HOLDOUT = HoldoutSplit(folds=4, fold=2)
TOXICITY_HOLDOUT = HoldoutSplit(folds=3, fold=1)
LANGUAGE_MODEL_HOLDOUT = HoldoutSplit(folds=7, fold=2)

MIN_SCORE = 0.7
MIN_COSINE = 0.9
SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
BENCHMARK_WINDOW_WORDS = 10
PASSAGE_WINDOW_WORDS = 50
PERIODIC_RUN_PARAMS = {"min_repeats": 4, "min_words": 6}
MIX_PARAMS = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}
EOS_TOKEN_ID = 2


def get_tokenizer_path() -> str:
    """Return the production tokenizer path, based on the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `embeddings`, `labels` or `benchmark` table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: HoldoutSplit
) -> DataFrame:
    """Read one column of `labels` as `(doc_id, label)`, excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~holdout.contains_row()).select(
        "doc_id", col(label_col).alias("label")
    )
