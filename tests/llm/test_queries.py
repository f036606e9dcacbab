"""Validate the queries on a realistic corpus against reference SQL and held-out labels."""

import duckdb
import pytest

from tests.compare import assert_same_rows, sort_rows, rows
from wardlake.llm import queries
from wardlake.llm.corpus import read_labels, read_pages
from wardlake.plain_sql import get_plain_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.line_quality,
        queries.exact_copies,
        queries.near_copies,
        queries.filter_interactions,
        queries.source_divergence,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(get_plain_sql(query))
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(rows(result_df), sort_rows(expected.fetchall()))


@pytest.mark.parametrize(
    ("query", "mark", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.93),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_classifier_is_accurate_on_held_out_documents(
    spark, sample_dir, query, mark, accuracy
):
    scored_df = query(spark, sample_dir).join(
        read_labels(spark, sample_dir), "doc_id", "left"
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == 1000
    assert all(0 <= row.score <= 1 for row in scored_rows)
    is_correct = [
        row.predicted == row[mark]
        for row in scored_rows
        if row.held_out and row[mark] is not None
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 100


def test_held_out_labels_are_excluded_from_training(spark, sample_dir):
    training_labels_df = queries.read_training_labels(spark, sample_dir, "toxic")
    hash_buckets = rows(
        training_labels_df.selectExpr("crc32(string(doc_id)) % 3").distinct()
    )
    assert hash_buckets == [(0,), (2,)]


def test_detected_language_matches_url_path(spark, sample_dir):
    pages_df = queries.page_languages(spark, sample_dir).join(
        read_pages(spark, sample_dir), "page_id"
    )
    predictions = pages_df.selectExpr(
        "split(url, '/')[3] AS truth", "text_language", "language"
    ).collect()
    assert (
        sum(row.truth == row.text_language for row in predictions)
        >= 0.97 * len(predictions)
        > 200
    )
    assert sum(row.truth == row.language for row in predictions) >= 0.99 * len(
        predictions
    )
