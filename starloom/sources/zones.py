"""Path conventions for the zones under a storage root."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from starloom.sources import files


@dataclass(frozen=True)
class DayZones:
    """Zone paths for one run date: ``<root>/<zone>/YYYY/MM/DD/<table>.<format>``."""

    root: str
    day: date

    def raw(self, table: str) -> str:
        return self._path("raw", f"{table}.csv")

    def clean(self, table: str) -> str:
        return self._path("clean", f"{table}.parquet")

    def modeling(self, table: str) -> str:
        return self._path("modeling", f"{table}.parquet")

    def quarantine(self, table: str) -> str:
        return self._path("quarantine", f"{table}.parquet")

    def report(self, name: str) -> str:
        return self._path("reports", f"{name}.parquet")

    def runs(self) -> str:
        return self._path("runs")

    def _path(self, zone: str, *names: str) -> str:
        return files.join(
            self.root, zone, self.day.isoformat().replace("-", "/"), *names
        )


def days(spark: SparkSession, root: str, zone: str) -> list[date]:
    """List the dates that have a folder in a zone, in order."""
    paths, dates = [()], []
    for _ in ("year", "month", "day"):
        paths = [
            (*path, name)
            for path in paths
            for name in files.list_folder(spark, files.join(root, zone, *path))
        ]
    for path in paths:
        with suppress(ValueError):
            dates.append(date.fromisoformat("-".join(path)))
    return dates


def erasure_folder(root: str) -> str:
    return files.join(root, "erasure")


def staging_folder(root: str) -> str:
    return files.join(root, "staging")


def stream_folder(root: str, job: str) -> str:
    return files.join(root, "streams", job)


def warehouse_folder(root: str) -> str:
    return files.join(root, "warehouse")
