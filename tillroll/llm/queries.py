"""Queries that run the operators with standard parameters, each called as ``query(spark, data_dir)``.

The data directory contains these Parquet tables:

``documents``
    ``doc_id``, ``text``, ``lang`` and ``source``.
``labels``
    ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents.
``embeddings``
    ``vec_id``, ``embedding`` and ``label``.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
Queries that can be expressed in SQL are followed by an equivalent ``*_SQL`` constant for DuckDB.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import ConfigurationError
from tillroll.llm import (
    backoff_lm,
    embedding_dedup,
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality,
    token_counts,
    toxicity,
)
from tillroll.sources import folders

SOURCE_WEIGHTS = mixing.repeating_weights(5, 2, 1)
END_OF_DOCUMENT = 2

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED_WORDS_SQL = _WORDS_SQL.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    folders.require_input(spark, path, f"table {name}")
    return spark.read.parquet(path)


def vocabulary_file(name: str) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens and add a checksum of each piece's ``ids``."""
    tokenizer_file = vocabulary_file("word_bpe_49k.json")
    pieces = packing.pack_documents(documents, tokenizer_file, END_OF_DOCUMENT)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        *(checksum if name == "ids" else name for name in pieces.columns), "ids"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate embeddings within each label, at a cosine threshold of 0.93."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


TEXT_DUPLICATES_SQL = f"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, {_LOWERED_WORDS_SQL} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT node, doc_id, list_distinct(list_transform(
        range(1, CASE WHEN len(words) = 0 THEN 1 ELSE greatest(len(words) - 3, 2) END),
        lambda place: array_to_string(words[place:place + 4], ' '))) AS shingles
    FROM texts),
postings AS (SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.node AS here, b.node AS there
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.node <> b.node
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(node, doc_id) AS (
    SELECT node, doc_id FROM sets
    UNION
    SELECT there, doc_id FROM reached JOIN links ON here = node)
SELECT sets.doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT node, min(doc_id) AS component_id FROM reached GROUP BY node) USING (node)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    automata = language_id.fit_languages(documents.filter(~is_held_out))
    prediction = language_id.predict_language("text", automata).alias("predicted")
    return documents.select("doc_id", is_held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", "predicted.*"
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict spam (labelled as low quality), then toxicity probabilities with a classifier chain."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("spam"), "toxic"
    )
    chain = toxicity.fit_chain(documents, labels, ["spam", "toxic"])
    return documents.select(
        "doc_id", toxicity.predict_categories("text", chain).alias("p")
    ).select(
        "doc_id",
        (F.col("p.toxic") > 0.5).alias("toxic"),
        F.col("p.toxic").alias("toxic_probability"),
        F.col("p.spam").alias("spam_probability"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained with a 10% holdout."""
    return backoff_lm.score_documents(
        read_table(spark, data_dir, "documents"), in_fold(0, 10)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the isolation forest."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    assessed_df = quality.assess_quality(documents, labels)
    leading_cols = ["doc_id", *quality.STATISTICS[:5], "base_failed", "kept"]
    return assessed_df.select(
        *leading_cols,
        *(name for name in assessed_df.columns if name not in leading_cols),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, cycling source weights through 5, 2 and 1."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    pieces = token_counts.read_pieces(vocabulary_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), pieces)
