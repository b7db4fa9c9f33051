"""Corpus queries that take ``(spark, data_dir)`` and read their input tables from ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from starloom.llm import (
    bpe,
    decontamination,
    line_dedup,
    lm_scoring,
    simhash,
    toxicity,
    warc,
)
from starloom.llm.lattice import UnigramModel
from starloom.llm.vocabularies import (
    BpeTokenizerFile,
    SentencePieceFile,
    tokenizer_path,
)
from starloom.sources import files
from starloom.sources.scratch import ScratchFolder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# DuckDB reference queries used by the tests. They cover the parts of two results that can be expressed in SQL.
WORD_BASELINE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
PAGE_REVISITS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the training split, excluding the 20% of documents that are held out."""
    return table(spark, data_dir, "labels").where(fold(5) != 0)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its component, linking pairs within Hamming distance 3."""
    components = simhash.find_near_duplicates(table(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines, and the number removed."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(documents, count_as="lines_removed")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(
        documents, BpeTokenizerFile(tokenizer_path(WORD_TOKENIZER)), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's marginal and word-baseline log-likelihoods, holding one of seven folds out of training."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", fold(7) == 2)
    vocabulary = UnigramModel.from_scores(
        SentencePieceFile(tokenizer_path(PIECE_VOCABULARY)).scores()
    )
    model = lm_scoring.fit(documents.where("NOT held_out"), vocabulary)
    return lm_scoring.score(documents, model, keep=("doc_id", "held_out"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read the records back, and return their catalogue."""
    archive_dir = ScratchFolder(spark).path
    warc.write_archive(table(spark, data_dir, "pages"), archive_dir)
    return warc.build_catalogue(warc.read_records(spark, archive_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and the alignment's score and position."""
    return decontamination.find_leaks(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.fit(documents, training_labels(spark, data_dir))
    scored = documents.select(
        "doc_id", (fold(5) == 0).alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
