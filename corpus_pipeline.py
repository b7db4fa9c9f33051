"""Training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All but
the last preserve the columns of ``docs``. See the operators in ``starloom.llm`` for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from starloom.llm import bpe, decontamination, line_dedup, queries, simhash, toxicity
from starloom.llm.vocabularies import BpeTokenizerFile, tokenizer_path
from starloom.sources.scratch import IterationCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on this corpus with weak supervision."""
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, queries.training_labels(spark, sf_dir))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. No documents are dropped."""
    return line_dedup.dedup_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Empty documents form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return decontamination.drop_contaminated(
        docs,
        decontamination.find_leaks(docs, queries.table(spark, sf_dir, "benchmark")),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count and the ``decoded`` text."""
    encoded_df = bpe.encode(
        docs,
        BpeTokenizerFile(tokenizer_path(queries.WORD_TOKENIZER)),
        with_decoded=True,
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet for the next stage to read."""
    docs = queries.table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
