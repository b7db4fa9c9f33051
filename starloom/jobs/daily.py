"""Daily pipeline: check sources, extract, clean, model, validate, stage, merge, publish and drop staging.

An interrupted run resumes after its last completed stage when restarted with the same arguments. Runs for different
dates may overlap, but snapshots are only merged in date order. Only one process may run a given date at a time.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import SparkSession

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry
from starloom.jobs import clean, extract, load, model, validate
from starloom.jobs.journal import RunJournal
from starloom.jobs.validate import OnFailure
from starloom.operators.merge import MergeRule
from starloom.plans import gold, merge_rules
from starloom.quality.gate import GateResult
from starloom.session import run_together
from starloom.sources import files, zones
from starloom.sources.snapshot import Tables
from starloom.sources.staging import Staging
from starloom.sources.stored_table import PendingVersion, StoredTable
from starloom.sources.zones import DayZones

log = logging.getLogger(__name__)

POLL_SECONDS = 1.0


@dataclass(frozen=True)
class RunOptions:
    """Run configuration. Do not change ``stable_keys`` or ``by_line`` during the lifetime of a warehouse.

    Attributes:
        on_failure: Whether to stop before staging, load anyway, or load only valid rows when validation fails.
        incremental: Extract only the run date's orders instead of a full snapshot.
        count_units: Use each order line's actual unit count instead of 1.
        stable_keys: Hash only ids into surrogate keys, so that a dimension has one row per id.
        idempotent: Merge facts so that reloading them inserts no duplicates.
        guard_day: Cutoff date for the standard merge. Earlier facts never match.
        by_line: Store the product id on the fact and include it in the merge key, so that a line is never
            duplicated, even if its product changes, arrives late or is deleted. Also idempotent.
        gzip: Compress the raw CSV files. Downstream readers must support gzip.
    """

    on_failure: OnFailure = OnFailure.STOP
    incremental: bool = False
    count_units: bool = False
    stable_keys: bool = False
    idempotent: bool = False
    guard_day: date = merge_rules.CUTOFF_DATE
    by_line: bool = False
    gzip: bool = False

    @property
    def rules(self) -> dict[str, MergeRule]:
        """The merge rule for each gold table."""
        if self.by_line:
            return merge_rules.star_rules(merge_rules.line_fact_rule())
        cutoff_rule = merge_rules.cutoff_fact_rule(self.guard_day)
        return merge_rules.star_rules(
            merge_rules.idempotent_fact_rule() if self.idempotent else cutoff_rule
        )

    def declarations(self, declared: SchemaRegistry) -> SchemaRegistry:
        """Return ``declared`` with any additional columns these options require."""
        return gold.with_line_ids(declared) if self.by_line else declared


@dataclass(frozen=True)
class RunReport:
    """Progress and results of a run. ``executed`` lists only the stages run by this call."""

    day: date
    executed: list[str]
    stopped_at_gate: bool
    source_verdict: GateResult
    gold_verdict: GateResult
    gold_rows: Mapping[str, int]
    quarantined_rows: Mapping[str, int]
    staged_rows: Mapping[str, int]
    version: int | None

    @property
    def loaded(self) -> bool:
        return self.version is not None


def run_day(
    spark: SparkSession,
    source: Tables,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
    options: RunOptions | None = None,
    until: str | None = None,
    start_over: bool = False,
    wait: timedelta = timedelta(),
) -> RunReport:
    """Run or resume the job for one date, up to and including the stage ``until``.

    A failed quality gate stops the run and is shown in the report; the next call starts from scratch, since the
    source may have been fixed. A date already loaded by any job is not reloaded unless ``start_over`` is set. A
    snapshot older than the latest loaded day raises ``StaleSnapshot``. To avoid making earlier dates stale, this run
    delays its merges for up to ``wait`` while any of their runs is in progress.
    """
    options = options or RunOptions()
    return _DailyRun(
        spark,
        source,
        root,
        day,
        options.declarations(declared),
        options,
        start_over,
        wait,
    ).advance(until)


def abandon_run(spark: SparkSession, root: str, day: date) -> None:
    """Mark a crashed run as stopped. Later dates stop waiting for it, and its next call starts from scratch."""
    journal = RunJournal.latest(spark, DayZones(root, day).runs())
    if journal.finished("start"):
        journal.record("stopped")


@dataclass
class _DailyRun:
    spark: SparkSession
    source: Tables
    root: str
    day: date
    declared: SchemaRegistry
    options: RunOptions
    start_over: bool
    wait: timedelta

    def __post_init__(self) -> None:
        self.warehouse = load.open_warehouse(self.spark, self.root, self.declared)
        self.journal = self._attempt()
        start_record = self.journal.result("start")
        self.sequence = start_record.get("sequence", load.FIRST_LOAD)
        self.staging = Staging(
            self.spark, self.root, self.declared.gold, start_record["run_id"]
        )
        self.executed: list[str] = []
        self._admit = partial(load.refuse_stale, self.day, self.options.incremental)

    def _attempt(self) -> RunJournal:
        """Return the journal of the attempt to resume, or start a new attempt that reuses the previous staging area."""
        journal = RunJournal.latest(self.spark, DayZones(self.root, self.day).runs())
        settings = {name: str(value) for name, value in asdict(self.options).items()}
        run_id = files.unique_name()
        if start_record := journal.result("start"):
            options_match = start_record["options"].items() <= settings.items()
            is_retry = (
                options_match
                and start_record.get("start_over")
                and not journal.finished("drop_staging")
            )
            if not journal.finished("stopped") and (is_retry or not self.start_over):
                if not options_match:
                    raise ValueError(
                        f"the run for {self.day} began with {start_record['options']}; use these or start over"
                    )
                return journal
            journal = journal.next_attempt()
            run_id = start_record["run_id"]

        last_sequence = self.warehouse.current().loads.get(
            load.daily_load_name(self.day)
        )
        sequence = (
            last_sequence + 1
            if self.start_over and last_sequence is not None
            else load.FIRST_LOAD
        )
        start_record = {
            "run_id": run_id,
            "options": settings,
            "start_over": self.start_over,
            "sequence": sequence,
        }
        journal.record("start", start_record)
        return journal

    def advance(self, until: str | None) -> RunReport:
        steps = self._steps()
        stages = [stage for step in steps for stage in step]
        if until is not None and until not in stages:
            raise ValueError(f"unknown stage {until!r}; this run has {stages}")
        selected_stages = stages[: stages.index(until) + 1] if until else stages

        try:
            if self.warehouse.current().holds(
                load.daily_load_name(self.day), self.sequence
            ):
                selected_stages = selected_stages[stages.index("publish") :]
            else:
                self._admit(self.warehouse.current())
            for step in steps:
                pending_stages = [
                    stage
                    for stage in step
                    if stage in selected_stages and not self.journal.finished(stage)
                ]
                run_together(self.spark, partial(self._execute, step), pending_stages)
                if self._gate_closed(step):
                    self._stop()
                    break
        except load.StaleSnapshot:
            self._stop()
            raise
        return self._report()

    def _stop(self) -> None:
        self.staging.drop()
        self.journal.record("stopped")

    def _steps(self) -> list[dict[str, Callable[[], dict | None]]]:
        """Return the steps in execution order. Stages within a step run concurrently."""
        options = self.options
        job_args = (self.spark, self.root, self.day)
        should_quarantine = options.on_failure == OnFailure.QUARANTINE
        return [
            {
                "check_sources": lambda: _log_validation_result(
                    extract.check_sources(self.spark, self.source, self.declared)
                )
            },
            {"extract": self._extract},
            {
                "clean": lambda: clean.clean(
                    *job_args, self.declared, options.count_units
                )
            },
            {
                "model": lambda: model.model(
                    *job_args, self.declared, options.stable_keys
                )
            },
            {
                "validate": lambda: _log_validation_result(
                    validate.validate(*job_args, self.declared)
                )
            },
            (
                {"quarantine": lambda: validate.quarantine(*job_args, self.declared)}
                if should_quarantine
                else {}
            ),
            {
                "stage": lambda: load.stage(
                    *job_args,
                    self.staging,
                    self.declared,
                    passing_only=should_quarantine,
                )
            },
            {
                f"merge_{name}": partial(self._prepare, name)
                for name in self.declared.gold
            },
            {"publish": self._publish},
            {"drop_staging": self.staging.drop},
        ]

    def _execute(self, step: Mapping[str, Callable], stage: str) -> None:
        log.info("%s: %s", self.day, stage)
        self.journal.record(stage, step[stage]())
        self.executed.append(stage)

    def _gate_closed(self, step: Mapping[str, Callable]) -> bool:
        gates = (
            ["check_sources", "validate"]
            if self.options.on_failure == OnFailure.STOP
            else ["check_sources"]
        )
        return any(not self._verdict(gate).passed for gate in gates if gate in step)

    def _extract(self) -> None:
        incremental = self.options.incremental
        gzip = self.options.gzip
        extract.extract(
            self.spark,
            self.source,
            self.root,
            self.day,
            self.declared,
            incremental,
            gzip=gzip,
        )

    def _draft(self, target: StoredTable) -> PendingVersion:
        return target.merge(
            self.staging.read(target.table.name),
            self.options.rules[target.table.name],
            by_day=True,
        )

    def _prepare(self, name: str) -> dict:
        deadline = time.monotonic() + self.wait.total_seconds()
        while time.monotonic() < deadline and self._earlier_run_under_way():
            time.sleep(POLL_SECONDS)
        return asdict(self._draft(self.warehouse.current()[name]))

    def _earlier_run_under_way(self) -> bool:
        version = self.warehouse.current()
        days = zones.days(self.spark, self.root, "runs")
        unloaded_days = (
            day
            for day in days
            if day < self.day
            and not version.holds(load.daily_load_name(day), load.FIRST_LOAD)
        )
        journals = (
            RunJournal.latest(self.spark, DayZones(self.root, day).runs())
            for day in unloaded_days
        )
        return not all(journal.finished("stopped") for journal in journals)

    def _publish(self) -> dict:
        """Commit the merges. The warehouse records the load, so a crash right after cannot cause a second merge."""
        merge_results = {
            name: self.journal.result(f"merge_{name}") for name in self.declared.gold
        }
        pending_versions = {
            name: PendingVersion.from_json(result)
            for name, result in merge_results.items()
            if result
        }
        loads = {load.daily_load_name(self.day): self.sequence}
        commit = self.warehouse.commit(
            dict.fromkeys(merge_results, self._draft),
            loads,
            pending_versions,
            self._admit,
        )
        for name, pending in commit.drafts.items():
            log.info("%s: %s %s", self.day, name, pending.total)
        return {"version": commit.version.number}

    def _verdict(self, stage: str) -> GateResult:
        return GateResult.from_json(self._result(stage).get("outcomes", ()))

    def _result(self, stage: str) -> dict:
        return self.journal.result(stage) or {}

    def _report(self) -> RunReport:
        return RunReport(
            day=self.day,
            executed=self.executed,
            stopped_at_gate=self.journal.finished("stopped"),
            source_verdict=self._verdict("check_sources"),
            gold_verdict=self._verdict("validate"),
            gold_rows=self._result("model"),
            quarantined_rows=self._result("quarantine"),
            staged_rows=self._result("stage"),
            version=self._result("publish").get("version"),
        )


def _log_validation_result(result: GateResult) -> dict:
    return {"outcomes": result.logged().outcomes}
