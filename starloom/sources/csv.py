"""CSV reader and writer that round-trip quotes, backslashes, line breaks, whitespace and microseconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import SchemaMismatch, TableDefinition
from starloom.functions.values import blanks_to_null
from starloom.sources import files
from starloom.sources.parquet import require_finished

# Multiline CSV files cannot be split across tasks, so cap their size at write time.
RECORDS_PER_FILE = 1_000_000

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite ``path`` with CSV files, each with a header. Nulls, empty strings and NaN become empty fields."""
    blanks_to_null(rows).write.options(
        **_DIALECT,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path, mode="overwrite", header=True, compression="gzip" if gzip else None)


def detect_write_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return the ``write`` options that preserve the compression of the files at ``path``."""
    return (
        {"gzip": True}
        if any(name.endswith(".gz") for name in files.list_folder(spark, path))
        else {}
    )


def read(spark: SparkSession, path: str, table: TableDefinition) -> DataFrame:
    """Read a CSV file or directory with the declared schema. Unparseable values become null.

    Fields are mapped by position, so a header that differs from the declared columns is rejected. One file's header
    is validated eagerly; the others are validated by the tasks that read them.
    """
    require_finished(spark, path)
    first_line = spark.read.text(path).first()
    if first_line is not None:
        header = [name.strip('"') for name in first_line.value.split(",")]
        if header != table.columns:
            raise SchemaMismatch(
                f"{path} has the header {header}, but {table.name} declares {table.columns}"
            )
    # By default, the parser treats NUL as an escape character and drops it from quoted strings.
    reader = spark.read.options(**_DIALECT, charToEscapeQuoteEscaping='"')
    return reader.csv(
        path, table.schema, header=True, enforceSchema=False, multiLine=True
    )
