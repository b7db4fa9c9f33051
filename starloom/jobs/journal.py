"""Persist a run's completed stages so that a new process can resume it."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.sources import files

FIRST_ATTEMPT = 1


class RunJournal:
    """Journal for one numbered attempt of a run. A stage is recorded only after all its output is written."""

    def __init__(self, spark: SparkSession, folder: str, attempt: int):
        self.attempt = attempt
        self._spark = spark
        self._folder = folder

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> RunJournal:
        return cls(
            spark,
            folder,
            max(map(int, files.list_folder(spark, folder)), default=FIRST_ATTEMPT),
        )

    def next_attempt(self) -> RunJournal:
        return RunJournal(self._spark, self._folder, self.attempt + 1)

    def result(self, stage: str) -> dict | None:
        """Return the stage's recorded result, or None if it has not completed."""
        return files.read_record(self._spark, self._path(stage))

    def finished(self, stage: str) -> bool:
        return self.result(stage) is not None

    def record(self, stage: str, result: dict | None = None) -> None:
        files.create_record(self._spark, self._path(stage), result or {})

    def _path(self, stage: str) -> str:
        return files.join(self._folder, f"{self.attempt:04d}", stage)
