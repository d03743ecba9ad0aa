"""Test each output column of the built-in corpus queries on small tables with known cases."""

from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratebook.llm import queries, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words_of
from tests.llm.test_embedding_dedup import brute_force_dedup, vectors
from tests.llm.test_language_model import reference_scores, collect_scores
from tests.llm.test_personal_data import REFERENCE_RULES, plain_spans
from tests.llm.test_simhash import reference_clusters, plain_fingerprint
from tests.llm.test_toxicity import insulting
from tests.support import collect_as_dict, values

# All addresses and numbers are synthetic.
PII_TEXT = "a@b.cd 10.0.0.1 é 4111 1111 1111 1111 or +1 (555) 010-9999, c@d.ef"
TEXTS = [
    *((prose if n % 3 else insulting)(n, 60) for n in range(40)),
    PII_TEXT,
    *EDGE_CASE_TEXTS,
]
TEXTS += [TEXTS[1], f"Own line.\n{TEXTS[2]}"]
SOURCES = [("a", "b", None)[n % 3] for n in range(len(TEXTS))]
EMBEDDING_MATRIX = np.float32(
    np.random.default_rng(0).normal(np.repeat(np.eye(8), 5, axis=0), 0.13)
)


def assign_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds


def write_corpus(spark, output_dir, should_flip_label=lambda doc_id: False) -> str:
    label_rows = [
        (n, *[int((n % 3 == 0) != should_flip_label(n))] * 2) for n in range(len(TEXTS))
    ]
    tables = {
        "documents": documents(spark, TEXTS, sources=SOURCES),
        "labels": spark.createDataFrame(
            label_rows, "doc_id long, quality int, toxic int"
        ),
        "embeddings": vectors(spark, enumerate(EMBEDDING_MATRIX.tolist())),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("planted"))


def test_embedding_duplicates(spark, data_dir):
    expected = brute_force_dedup(EMBEDDING_MATRIX)
    assert values(queries.embedding_duplicates(spark, data_dir)) == expected
    assert {is_kept for *_, is_kept in expected} == {True, False}


@pytest.mark.parametrize(
    "query, folds, fold",
    [(queries.quality_scores, 4, 2), (queries.toxicity_scores, 3, 1)],
)
def test_held_out_labels_do_not_affect_scores(
    spark, data_dir, tmp_path, query, folds, fold
):
    scored_rows = values(query(spark, data_dir))
    flipped_dir = write_corpus(
        spark, tmp_path, lambda doc_id: assign_fold(doc_id, folds) == fold
    )
    assert values(query(spark, flipped_dir)) == scored_rows
    for doc_id, held_out, score, predicted in scored_rows:
        assert (held_out, predicted) == (
            assign_fold(doc_id, folds) == fold,
            int(score >= 0.7),
        )


def test_simhash_duplicates(spark, data_dir):
    fingerprints = list(map(plain_fingerprint, TEXTS))
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_clusters(fingerprints, 2).items()
    ]
    assert values(queries.simhash_duplicates(spark, data_dir)) == sorted(expected)


def test_language_model_scores(spark, data_dir):
    train_texts = [text for n, text in enumerate(TEXTS) if assign_fold(n, 7) != 2]
    n_train_tokens = sum(len(words_of(text)) + 1 for text in train_texts)
    scored_df = queries.language_model_scores(spark, data_dir)
    assert collect_scores(scored_df) == reference_scores(train_texts, TEXTS, order=4)
    assert values(scored_df, "doc_id", "held_out", "train_tokens") == [
        (n, assign_fold(n, 7) == 2, n_train_tokens) for n in range(len(TEXTS))
    ]


def test_encoded_documents(spark, data_dir):
    tokenizer = Tokenizer.from_file(settings.get_tokenizer_path())
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in TEXTS
    ]
    assert values(queries.encoded_documents(spark, data_dir)) == [
        (n, end - len(ids), len(ids), crc32(np.array(ids, "<u4")))
        for n, (ids, end) in enumerate(zip(encoded, accumulate(map(len, encoded))))
    ]


def test_deduplicated_lines(spark, data_dir):
    *unchanged_rows, exact_duplicate, partial_duplicate = values(
        queries.deduplicated_lines(spark, data_dir)
    )
    assert unchanged_rows == [(n, 0, 0, "", text) for n, text in enumerate(TEXTS[:-2])]
    assert exact_duplicate[1:] == (4, len(TEXTS[1]), "0,1,2,3", "")
    assert partial_duplicate[1:] == (4, len(TEXTS[2]) + 1, "1,2,3,4", "Own line.")


def test_personal_data_spans(spark, data_dir):
    expected = []
    for n, spans in enumerate(map(plain_spans, TEXTS)):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [serialized_spans.count(f"{kind}:") for kind in REFERENCE_RULES]
        expected.append(
            (
                n,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert values(queries.personal_data_spans(spark, data_dir)) == expected


def test_source_mix(spark, data_dir):
    sizes = [len(words_of(text)) for text in TEXTS]
    mix_df = queries.source_mix(spark, data_dir)
    size_a, size_b, size_null = (sum(sizes[offset::3]) for offset in range(3))
    # Source a (weight 5) is capped, so the other sources split the remaining budget 2:1.
    remaining = 1.5 * sum(sizes) - 2 * size_a
    targets = {
        "a": (size_a, 2 * size_a),
        "b": (size_b, remaining * 2 / 3),
        None: (size_null, remaining / 3),
    }
    assert values(mix_df, "doc_id", "size", "source_size", "target") == [
        pytest.approx((n, size, *targets[SOURCES[n]])) for n, size in enumerate(sizes)
    ]
    word_counts = collect_as_dict(
        mix_df.groupBy("source").agg(F.sum("taken").alias("words")), "source", "words"
    )
    assert all(
        abs(word_counts[source] - target) <= max(sizes) / 2
        for source, (_, target) in targets.items()
    )
    assert mix_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
