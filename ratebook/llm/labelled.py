"""Sample a bounded number of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `(draw, label, text)` for the `max_rows` labelled documents with the lowest id hash (`draw`).

    `labels` has `doc_id` and `label` columns. Null ids and labels other than 0 and 1 are ignored,
    and a document with both labels is labelled 1. Duplicate ids resolve to the maximum `text`.
    Only ids are shuffled to select the sample, and only the sampled ids are broadcast.
    """
    labelled = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    # Hashes are uniformly distributed, so the lowest fall well below this threshold. Without the
    # prefilter, every task would send `max_rows` candidates to the final top-k task.
    sample_fraction = (2 * max_rows + 100) / max(labelled.count(), 1)
    sampled = (
        labelled.filter(col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
