"""Tests for the built-in corpus queries and the pipeline on sample data and edge cases."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import bpe, queries
from blotter.llm.documents import load
from blotter.queries.catalog import load_equivalent_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    random_text,
    random_toxic_text,
    table,
)


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.jaccard_groups])
def test_query_matches_equivalent_sql(spark, small_data, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_data}/documents.parquet'"
        )
        expected = connection.sql(load_equivalent_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, small_data), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_leaks,
        queries.token_planes,
        queries.personal_data_spans,
        queries.jump_shards,
        queries.bpe_round_trip,
        queries.quality_verdicts,
    ],
)
def test_query_returns_one_row_per_document(spark, small_data, query):
    doc_ids = [(row.doc_id,) for row in query(spark, small_data).collect()]
    assert to_multiset(doc_ids) == to_multiset(
        load(spark, small_data, "documents"), "doc_id"
    )


def test_toxicity_on_held_out_documents(spark, large_data):
    scored_df = queries.toxicity_scores(spark, large_data).filter("held_out")
    labeled_rows = scored_df.join(load(spark, large_data, "labels"), "doc_id").collect()
    confusion = to_multiset([(row.toxic, row.predicted) for row in labeled_rows])
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 99 * confusion[0, 1]
    )
    # Some low-quality documents are labeled toxic even though no insult remains in their text,
    # so only high-quality prose is required to have no false negatives.
    prose_confusion = to_multiset(
        [(row.toxic, row.predicted) for row in labeled_rows if row.quality == 1]
    )
    assert prose_confusion[1, 1] > 50 and prose_confusion[1, 0] == 0


def test_weak_quality_predictions_agree_with_ground_truth(spark, medium_data):
    scored_df = queries.weak_quality_scores(spark, medium_data)
    confusion = to_multiset(
        scored_df.join(load(spark, medium_data, "labels"), "doc_id"), "quality", "kept"
    )
    assert confusion[1, True] >= 49 * confusion[1, False]
    assert confusion[0, False] > 9 * confusion[0, True]


def run_pipeline(spark, data_dir, rows):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, random_text(-1000, 25))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, data_dir)


def test_pipeline_applies_every_stage(spark, target, ranks):
    labeled_rows = [
        (doc_id, random_toxic_text(doc_id) if doc_id % 5 == 0 else random_text(doc_id))
        for doc_id in range(200)
    ]
    injected_rows = [
        (300, random_toxic_text(300)),
        (301, f"{random_text(1)} again"),
        (302, f"{random_text(302)} {random_text(-1000, 25)}"),
        # The email address is synthetic.
        (303, f"{random_text(303)} someone@example.org"),
    ]
    encoded_df = run_pipeline(
        spark, target, labeled_rows + injected_rows + EDGE_CASE_ROWS
    )
    text = bpe.decode(F.col("ids"), bpe.Vocabulary.from_ranks(ranks)).cast("string")
    expected = [row for row in labeled_rows if row[0] % 5] + [
        (303, f"{random_text(303)} [EMAIL]")
    ]
    expected += [(doc_id, text or "") for doc_id, text in dict.fromkeys(EDGE_CASE_ROWS)]
    assert to_multiset(encoded_df.select("doc_id", text)) == to_multiset(expected)


def test_pipeline_handles_empty_corpus(spark, target):
    assert run_pipeline(spark, target, []).count() == 0
