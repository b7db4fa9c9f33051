"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch writes negative entries to retract the previous counts of the affected documents, and positive entries
for their new counts. The measures are additive, so the new totals are the previous totals plus these deltas, and
unchanged text is never rescanned. A batch's entries and totals are written to a new folder and become visible only
once a commit record references that folder and the batch id. Commits are therefore idempotent: a batch that is
delivered twice, or retried after a crash, is applied exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    posexplode_outer,
)

from starloom.llm import text
from starloom.llm.vocabularies import TokenizerFile
from starloom.llm.workers import StepCheckpoints, make_arrow_udf
from starloom.session import create_small_df
from starloom.sources import files

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("documents", "chars", "tokens")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents bigint, chars bigint, tokens bigint"
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"


def count_tokens(
    documents: DataFrame, tokenizers: Sequence[TokenizerFile]
) -> DataFrame:
    """Return ``doc_id``, grouping keys and measures per input row and tokenizer. Null or empty text has zero tokens."""
    spark = documents.sparkSession
    tokenizers_bc = spark.sparkContext.broadcast(list(tokenizers))

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            [tokenizer.count(content) for tokenizer in tokenizers_bc.value]
            for content in text.as_strings(texts)
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    counts_df = documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("lang").cast("string"),
        coalesce(length("text"), lit(0)).cast("long").alias("chars"),
        posexplode_outer(
            make_arrow_udf(spark, count_batch_tokens, "array<bigint>")("text")
        ).alias("index", "tokens"),
    )
    version = get(lit([tokenizer.version for tokenizer in tokenizers]), "index")
    counts_df = counts_df.withColumns(
        {"tokenizer": version, "documents": lit(1).cast("long")}
    )
    return counts_df.select("doc_id", *GROUP, *MEASURES)


class TokenLedger:
    """A ledger of token totals stored under ``root``. Supports concurrent commits from multiple processes."""

    def __init__(
        self, spark: SparkSession, root: str, tokenizers: Sequence[TokenizerFile]
    ):
        if not tokenizers:
            raise ValueError("a ledger needs at least one tokenizer")
        self._spark = spark
        self._root = root
        self._tokenizers = tokenizers
        self._commits: list[dict] = []

    def totals(self) -> DataFrame:
        """Return the latest totals for each non-empty group. A null source or language forms its own group."""
        return self._read(self._refresh()[-1:], "totals", _TOTALS_SCHEMA)

    def commit(
        self,
        batch_id: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless ``batch_id`` is already committed. Return whether this call applied it.

        ``upserts`` are new or updated documents with ``source`` and ``lang``. They replace all existing counts for
        their ids, including counts from other tokenizer versions. ``deletes`` needs only ``doc_id``. Unknown and
        duplicate deletes are no-ops, and an id in both inputs is upserted. Upserts are not deduplicated by id, and
        null is a valid id.
        """
        if self._has(batch_id):
            return False
        with StepCheckpoints(self._spark) as checkpoints:
            new_entries = create_small_df(self._spark, [], _ENTRIES_SCHEMA)
            if upserts is not None:
                new_entries = checkpoints.store(count_tokens(upserts, self._tokenizers))
            affected_ids = new_entries.select("doc_id")
            if deletes is not None:
                affected_ids = affected_ids.union(deletes.select("doc_id"))
            while not self._has(batch_id):
                if self._append(batch_id, new_entries, affected_ids):
                    return True
        return False

    def _append(
        self, batch_id: str, new_entries: DataFrame, affected_ids: DataFrame
    ) -> bool:
        """Try an optimistic commit on top of the known commits. Roll back and return False on a write conflict."""
        prior_entries = self._read(self._commits, "entries", _ENTRIES_SCHEMA)
        to_retract = prior_entries.join(
            affected_ids.toDF("touched").distinct(),
            expr("doc_id <=> touched"),
            "left_semi",
        )
        retractions = _aggregate_net_totals(to_retract, "doc_id", *GROUP).withColumns(
            {name: -col(name) for name in MEASURES}
        )

        folder = files.ManagedFolder(self._spark, files.join(self._root, "batches"))
        commit_record = {"batch_id": batch_id, "folder": folder.path.rpartition("/")[2]}
        new_entries.unionByName(retractions).write.parquet(
            files.join(folder.path, "entries")
        )
        deltas = self._read([commit_record], "entries", _TOTALS_SCHEMA)
        totals = _aggregate_net_totals(
            self._read(self._commits[-1:], "totals", _TOTALS_SCHEMA).unionByName(
                deltas
            ),
            *GROUP,
        )
        totals.write.parquet(files.join(folder.path, "totals"))
        if files.create_record(self._spark, self._next_record(), commit_record):
            return True
        folder.remove()
        return False

    def _has(self, batch_id: str) -> bool:
        return any(commit["batch_id"] == batch_id for commit in self._refresh())

    def _refresh(self) -> list[dict]:
        while commit_record := files.read_record(self._spark, self._next_record()):
            self._commits.append(commit_record)
        return self._commits

    def _next_record(self) -> str:
        return files.join(self._root, "commits", f"{len(self._commits):010d}")

    def _read(self, commits: Sequence[dict], table: str, schema: str) -> DataFrame:
        paths = [
            files.join(self._root, "batches", commit["folder"], table)
            for commit in commits
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self._spark, [], schema)
        )


def _aggregate_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    return (
        entries.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .where("documents != 0")
    )
