"""Queries that exercise the daily pipeline and its stages, each in a fresh storage root."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit

from starloom.declarations import DEFAULT_REGISTRY
from starloom.functions.keys import pack_keys
from starloom.functions.times import DAY
from starloom.jobs import (
    backfill,
    catalog,
    clean,
    erase,
    extract,
    load,
    model,
    validate,
)
from starloom.jobs.daily import (
    POLL_SECONDS,
    RunOptions,
    RunReport,
    abandon_run,
    run_day,
)
from starloom.jobs.validate import OnFailure
from starloom.operators.joins import lookup_join, union_all
from starloom.plans import gold, silver
from starloom.quality.warehouse_audits import audit_dimension_references
from starloom.queries import dataset
from starloom.queries.dataset import EARLIER_DAY, LATEST_DAY
from starloom.queries.merges import create_earlier_warehouse
from starloom.reports import sales
from starloom.session import run_together, scoped_settings, create_small_df
from starloom.sources.scratch import stored
from starloom.sources.staging import Staging
from starloom.sources.warehouse import Version

RUN_DAYS = (EARLIER_DAY, LATEST_DAY)


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for both snapshots and return row counts and failed checks per run and table."""
    root = dataset.create_temp_root(spark)
    warehouse = load.open_warehouse(spark, root)

    def summarize_table(report: RunReport, version: Version, name: str) -> DataFrame:
        failed_checks = sum(
            failure.table_name == name for failure in report.gold_verdict.failures
        )
        return (
            version[name]
            .scan()
            .select(
                lit(report.day).alias("run_date"),
                lit(name).alias("table_name"),
                lit(report.gold_rows.get(name, 0)).cast("bigint").alias("gold_rows"),
                lit(failed_checks).alias("failed_checks"),
                lit(report.loaded).alias("loaded"),
                F.count("*").alias("warehouse_rows"),
            )
        )

    runs = [(_run(spark, data_dir, root, day), warehouse.current()) for day in RUN_DAYS]
    return union_all(
        summarize_table(report, version, name)
        for report, version in runs
        for name in warehouse.tables
    )


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the second run at three points, then return daily fact table totals."""
    root = dataset.create_temp_root(spark)
    _run(spark, data_dir, root, EARLIER_DAY, OnFailure.LOG)
    for stop_step in ("clean", "merge_dim_products", "publish", None):
        _run(spark, data_dir, root, LATEST_DAY, OnFailure.LOG, until=stop_step)
    return _summarize_fact_by_day(load.open_warehouse(spark, root).current())


def daily_run_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both days with invalid rows quarantined and return the facts with surrogate keys resolved to natural keys."""
    root = dataset.create_temp_root(spark)
    for day in RUN_DAYS:
        _run(spark, data_dir, root, day, OnFailure.QUARANTINE)
    version = load.open_warehouse(spark, root).current()
    facts = pack_keys(
        version[gold.FACT_TABLE].scan(),
        [dimension.key for dimension in gold.DIMENSIONS],
    )
    for dimension in (gold.CENTERS, gold.USERS, gold.PRODUCTS):
        key_lookup = version[dimension.name].read().select(dimension.key, dimension.id)
        facts = lookup_join(
            facts, pack_keys(key_lookup, [dimension.key]), dimension.key
        )
    id_columns = (dimension.id for dimension in gold.DIMENSIONS)
    return facts.select(
        "order_id",
        *id_columns,
        "status",
        gold.FACT_PARTITION_COLUMN,
        "total_sale_price",
        "profit",
    )


def daily_run_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both days with unit counts, stable keys and one fact per order and product, then return daily totals."""
    root = dataset.create_temp_root(spark)
    options = RunOptions(
        OnFailure.LOG, count_units=True, stable_keys=True, by_line=True, gzip=True
    )
    for day in RUN_DAYS:
        run_day(spark, dataset.source(spark, data_dir, day), root, day, options=options)
    return _summarize_fact_by_day(load.open_warehouse(spark, root).current())


def overlapping_runs_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both days concurrently while a reader audits each warehouse version as soon as it is published.

    The only ordering constraint is the pipeline's rule that an in-progress run for an earlier date merges first.
    Returns the load count, fact row count and referential integrity counts per version and dimension. A lost update
    would show up in the row count, and a mix of old and new tables as dangling foreign keys.
    """
    root = dataset.create_temp_root(spark)
    warehouse = load.open_warehouse(spark, root)
    options = RunOptions(OnFailure.LOG, gzip=True)

    def run_or_abandon(day: date) -> RunReport:
        try:
            return run_day(
                spark,
                dataset.source(spark, data_dir, day),
                root,
                day,
                options=options,
                wait=DAY,
            )
        except Exception:
            abandon_run(spark, root, day)
            raise

    def audit_version(version: Version) -> DataFrame:
        audit = audit_dimension_references(
            {name: version[name].scan() for name in warehouse.tables}
        )
        counts = {
            "version": lit(version.number),
            "runs_loaded": lit(len(version.loads)),
        }
        counts["fact_rows"] = expr("linked_facts + unlinked_facts + dangling_facts")
        return stored(audit.withColumns(counts).select(*counts, *audit.columns))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_together, spark, run_or_abandon, RUN_DAYS)
        audits = []
        while not future.done() or len(audits) <= warehouse.current().number:
            if len(audits) <= warehouse.current().number:
                audits.append(audit_version(warehouse.version(len(audits))))
            wait([future], timeout=POLL_SECONDS)
    future.result()
    return union_all(audits)


def separate_stages_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages separately and try to load the later day before validation, after it, and with quarantine.

    Returns the outcome, failed check count, quarantined row count and resulting row count per attempt and table.
    """
    root = dataset.create_temp_root(spark)
    warehouse = load.open_warehouse(spark, root)

    def prepare_gold(day: date) -> None:
        source = dataset.source(spark, data_dir, day)
        extract.check_sources(spark, source).require()
        extract.extract(spark, source, root, day, gzip=True)
        clean.clean(spark, root, day)
        model.model(spark, root, day)

    def try_load(
        attempt: int, day: date, on_failure: OnFailure = OnFailure.STOP
    ) -> list[DataFrame]:
        report = load.load_day(spark, root, day, on_failure=on_failure)
        version = warehouse.current()
        return [
            version[name]
            .scan()
            .select(
                lit(attempt).alias("attempt"),
                lit(name).alias("table_name"),
                lit(report.outcome.value).alias("outcome"),
                lit(
                    sum(
                        failure.table_name == name
                        for failure in report.verdict.failures
                    )
                ).alias("failed_checks"),
                lit(report.quarantined_rows.get(name, 0))
                .cast("bigint")
                .alias("quarantined_rows"),
                F.count("*").alias("warehouse_rows"),
            )
            for name in warehouse.tables
        ]

    prepare_gold(EARLIER_DAY)
    validate.validate(spark, root, EARLIER_DAY)
    results = try_load(1, EARLIER_DAY)
    prepare_gold(LATEST_DAY)
    results += try_load(2, LATEST_DAY)
    validate.validate(spark, root, LATEST_DAY)
    return union_all(
        [
            *results,
            *try_load(3, LATEST_DAY),
            *try_load(4, LATEST_DAY, OnFailure.QUARANTINE),
        ]
    )


def warehouse_query_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly profit after each of the two runs, using one SQL query over the named star schema tables."""
    root = dataset.create_temp_root(spark)
    model.write_calendar(spark, root)

    def run_and_query(day: date) -> DataFrame:
        _run(spark, data_dir, root, day, OnFailure.LOG)
        return catalog.query(spark, root, sales.STAR_PROFIT_SQL).select(
            lit(day).alias("run_date"), "*"
        )

    return union_all(map(run_and_query, RUN_DAYS))


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both days, erase users missing from the later snapshot, and count affected and remaining rows per table."""
    root = dataset.create_temp_root(spark)
    for day in RUN_DAYS:
        _run(spark, data_dir, root, day, OnFailure.LOG)
    earlier, latest = (
        dataset.source(spark, data_dir, day)["users"].selectExpr("id AS user_id")
        for day in RUN_DAYS
    )
    results = erase.erase_users(
        spark, root, earlier.join(latest, "user_id", "left_anti")
    )

    version = load.open_warehouse(spark, root).current()
    readers = {
        "raw": extract.read_raw,
        "clean": clean.read_silver,
        "modeling": model.read_gold,
    }
    tables = {
        (zone, day): read(spark, root, day)
        for zone, read in readers.items()
        for day in RUN_DAYS
    }
    tables[erase.WAREHOUSE, None] = {
        name: version[name].scan() for name in (gold.USERS.name, gold.FACT_TABLE)
    }

    def summarize_erasure(result: erase.ErasureResult) -> DataFrame:
        unlinked = (
            count_if(isnull(gold.USERS.key))
            if result.table_name == gold.FACT_TABLE
            else lit(None)
        )
        return tables[result.zone, result.run_date][result.table_name].select(
            lit(result.zone).alias("zone"),
            lit(result.run_date).cast("date").alias("run_date"),
            lit(result.table_name).alias("table_name"),
            lit(result.affected_rows).cast("bigint").alias("affected_rows"),
            F.count("*").alias("rows_after"),
            unlinked.cast("bigint").alias("unlinked_facts"),
        )

    return union_all(
        summarize_erasure(result)
        for result in results
        if (result.zone, result.run_date) in tables
    )


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean the latest snapshot, and count the records read, dropped and kept per table."""
    root = dataset.create_temp_root(spark)
    extract.extract(spark, dataset.load_shop(spark, data_dir).source, root, LATEST_DAY)
    table_stats = clean.clean(spark, root, LATEST_DAY)
    silver_tables = clean.read_silver(spark, root, LATEST_DAY)
    # Counting rows in the output files only reads their footers.
    for name, count in run_together(
        spark, lambda name: silver_tables[name].count(), silver_tables
    ).items():
        table_stats[name] = table_stats[name]._replace(rows_kept=count)
    schema = ", ".join(
        [
            "table_name string",
            *(f"{field} bigint" for field in clean.CleaningStats._fields),
        ]
    )
    return create_small_df(
        spark, ((name, *stats) for name, stats in table_stats.items()), schema
    ).drop("unfit_values")


def model_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the latest snapshot's silver files and audit referential integrity per dimension."""
    root = dataset.create_temp_root(spark)
    clean.write_silver(
        spark,
        silver.tables(dataset.load_shop(spark, data_dir).source),
        root,
        LATEST_DAY,
    )
    model.model(spark, root, LATEST_DAY)
    return audit_dimension_references(model.read_gold(spark, root, LATEST_DAY)).drop(
        "dangling_facts"
    )


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest snapshot's gold files, returning one row per declared check and per column type mismatch."""
    root = _prepare_gold_root(spark, data_dir, [LATEST_DAY])
    results = (
        validate.validate(spark, root, LATEST_DAY)
        .to_frame(spark)
        .where("check_name != 'type' OR NOT success")
    )
    return results.select(
        "table_name", "column_name", "check_name", "row_count", "failed_rows", "success"
    )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the earlier and then the latest gold tables, and return staging row counts per table and partition."""
    root = _prepare_gold_root(spark, data_dir, RUN_DAYS)
    staging = Staging(spark, root, DEFAULT_REGISTRY.gold)
    for day in RUN_DAYS:
        load.stage(spark, root, day, staging)

    def summarize_table(name: str) -> DataFrame:
        df = staging.read(name)
        partition_column = staging.tables[name].partition
        return (
            df.groupBy([partition_column] if partition_column else [])
            .count()
            .select(
                lit(f"staging_{name}").alias("table_name"),
                (
                    col(partition_column)
                    if partition_column
                    else lit(None).cast("date")
                ).alias("partition_day"),
                col("count").alias("row_count"),
                lit(len(df.columns)).alias("column_count"),
            )
        )

    return union_all(map(summarize_table, staging.tables))


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged latest snapshot into a warehouse loaded with the earlier one, and return merge statistics."""
    root = _prepare_gold_root(spark, data_dir, RUN_DAYS)
    load.merge(
        load.open_warehouse(spark, root), model.read_gold(spark, root, EARLIER_DAY)
    )
    name_field, *count_fields = load.MergeStats._fields
    schema = ", ".join(
        [f"{name_field} string", *(f"{field} bigint" for field in count_fields)]
    )
    return create_small_df(
        spark,
        load.load_day(spark, root, LATEST_DAY, on_failure=OnFailure.LOG).accounts,
        schema,
    )


def backfill_missed_days(
    spark: SparkSession,
    data_dir: str,
    first: date = EARLIER_DAY + DAY,
    last: date = LATEST_DAY,
) -> DataFrame:
    """Backfill day by day from the earlier snapshot, stopping and resuming halfway, and return daily fact totals."""
    warehouse = create_earlier_warehouse(spark, data_dir)
    source = dataset.load_shop(spark, data_dir).source
    backfill.backfill(
        warehouse, source, first, last, max_days=((last - first).days + 1) // 2
    )
    backfill.backfill(warehouse, source, first, last)
    return _summarize_fact_by_day(warehouse.current()).drop("unkeyed_rows")


def _run(
    spark: SparkSession,
    data_dir: str,
    root: str,
    day: date,
    on_failure: OnFailure = OnFailure.STOP,
    until: str | None = None,
) -> RunReport:
    options = RunOptions(on_failure, gzip=True)
    return run_day(
        spark,
        dataset.source(spark, data_dir, day),
        root,
        day,
        options=options,
        until=until,
    )


def _prepare_gold_root(spark: SparkSession, data_dir: str, days: Iterable[date]) -> str:
    root = dataset.create_temp_root(spark)

    def write_snapshot(day: date) -> None:
        model.write_gold(
            spark, dataset.load_shop(spark, data_dir, day, bulk=True).star, root, day
        )

    with scoped_settings(spark, silver.BULK_SETTINGS):
        run_together(spark, write_snapshot, days)
    return root


def _summarize_fact_by_day(version: Version) -> DataFrame:
    return (
        version[gold.FACT_TABLE]
        .scan()
        .groupBy(gold.FACT_PARTITION_COLUMN)
        .agg(
            F.count("*").alias("fact_rows"),
            count_if(isnull("product_key")).alias("unkeyed_rows"),
            F.sum("total_sale_price").alias("revenue"),
        )
    )
