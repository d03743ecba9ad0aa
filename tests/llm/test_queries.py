"""Test the built-in corpus queries and the pipeline on the sample tables."""

import duckdb
import pytest

from corpus_pipeline import STAGES, run
from ratebook.llm import queries
from ratebook.llm.settings import read_corpus_table
from ratebook.sources.scratch import materialize
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import assert_same_rows, values

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.simhash_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double,bits_per_byte:double",
    queries.encoded_documents: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.deduplicated_lines: "doc_id:bigint,n_removed_lines:bigint,n_removed_chars:bigint,"
    "removed_lines:string,text:string",
    queries.personal_data_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,"
    "n_phone:bigint,base_sha256:string,spans:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
    "copies:bigint,source:string",
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_returns_one_row_per_input_row(spark, data_root, query):
    data_dir = f"{data_root}/sf0.001"
    result_df = query(spark, data_dir)
    key_col = result_df.columns[0]
    input_df = read_corpus_table(
        spark, data_dir, "embeddings" if key_col == "vec_id" else "documents"
    )
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert sorted(result_df.toArrow()[key_col].to_pylist()) == [
        n for (n,) in values(input_df, key_col)
    ]


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.97),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, data_root, query, label, accuracy
):
    data_dir = f"{data_root}/sf0.1"
    result_df = query(spark, data_dir)
    eval_df = result_df.filter("held_out").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert result_df.schema.simpleString() == f"struct<{PREDICTION_SCHEMA}>"
    assert eval_df.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= accuracy


@pytest.mark.parametrize(
    "query, statement, finding",
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL, "contaminated"),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, "n_removed"),
    ],
    ids=["benchmark_overlap", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement, finding):
    data_dir = f"{data_root}/sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(statement).to_arrow_table()
    assert any(expected[finding].to_pylist())
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


def test_each_pipeline_stage_transforms_its_input(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    results = [read_corpus_table(spark, data_dir)]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    raw_ids, filtered_ids, deduped_ids, decontaminated_ids, mixed_ids, encoded_ids = (
        values(df, "doc_id") for df in results
    )
    contaminated_ids = values(
        queries.benchmark_overlap(spark, data_dir).filter("contaminated"), "doc_id"
    )
    assert (
        set(raw_ids)
        > set(filtered_ids)
        > set(deduped_ids)
        > set(decontaminated_ids)
        > set(mixed_ids)
    )
    assert results[2].select("text").distinct().count() == len(deduped_ids)
    assert set(decontaminated_ids) == set(deduped_ids) - set(contaminated_ids)
    assert encoded_ids == mixed_ids and len(mixed_ids) > len(decontaminated_ids)
    assert values(run(spark, data_dir)) == values(results[-1])


def test_each_pipeline_stage_handles_edge_case_rows(spark, data_root):
    texts = [None, "", prose(0), prose(0), prose(1, 50_000), prose(2)]
    ids = [1, 2, 3, 3, 4, None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "score", "copies", "start", "component_id"
    )
    results = {
        name: stage(spark, docs, f"{data_root}/sf0.001") for name, stage in STAGES
    }
    output_ids = {
        name: [n for (n,) in values(df, "doc_id")] for name, df in results.items()
    }
    assert all(results[name].columns == docs.columns for name, _ in STAGES[:-1])
    assert (
        output_ids["quality"].count(1) == output_ids["quality"].count(2)
        and output_ids["quality"].count(3) != 1
    )
    assert output_ids["near_duplicates"] == [1, 3, 4]
    assert (
        output_ids["decontamination"]
        == output_ids["token_files"]
        == [None, 1, 2, 3, 3, 4]
    )
    assert set(output_ids["mixing"]) == {None, 3, 4}


def test_pipeline_handles_empty_tables(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = read_corpus_table(spark, f"{data_root}/sf0.001", name)
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).collect() == []
