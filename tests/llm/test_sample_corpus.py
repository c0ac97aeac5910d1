"""Test the built-in queries and the pipeline on the sample data."""

import zlib

import duckdb
import numpy as np
from tests.llm.corpus import documents, sorted_rows, table
from tillroll.llm import queries


def test_text_duplicates_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.TEXT_DUPLICATES_SQL).fetchall()
    actual = queries.text_duplicates(spark, sample_dir).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labelled_df = queries.read_table(spark, sample_dir, "documents")
    expected = dict(labelled_df.select("doc_id", "lang").collect())
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == expected[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root, tmp_path):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    labels.filter(~queries.in_fold(0, 4)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    held_out_df = labels.filter(queries.in_fold(0, 4)).withColumnRenamed(
        "toxic", "truth"
    )
    predictions = (
        queries.toxic_documents(spark, str(tmp_path))
        .join(held_out_df, "doc_id")
        .collect()
    )
    assert np.mean([row.toxic for row in predictions if not row.truth]) < 0.01
    # Low-quality texts inherit their source text's toxic label, even if no toxic words remain.
    assert (
        np.mean([row.toxic for row in predictions if row.truth and row.quality]) > 0.95
    )
