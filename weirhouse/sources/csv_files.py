"""Read plain CSV files using the same type inference rules as archived CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.columns import quoted
from weirhouse.sources.declared import cast_to_schema, enforce_schema
from weirhouse.sources.exports import InvalidExportError
from weirhouse.sources.inference import infer_types, cast_columns
from weirhouse.sources.tables import StoredTable, Tags


def _headers_match(spark: SparkSession, path: str) -> bool:
    """Return whether all files have the same header line, ignoring quotes, line endings and BOM."""
    lines_df = spark.read.text(path).filter("_metadata.file_block_start = 0")
    header_hash = F.first(F.xxhash64(F.translate("value", '"\ufeff', ""))).alias(
        "header"
    )
    headers_df = lines_df.groupBy("_metadata.file_path").agg(header_hash)
    return headers_df.select("header").distinct().count() == 1


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files with a common header as string columns. Empty fields become empty strings.

    A record with too few or too many fields fails any job that reads all columns. Spark cannot
    split files in multiline mode, so pass `multiline=False` for large files with no quoted newlines.
    """
    # Spark's automatic CRLF detection also rewrites CRLF inside quoted values. Use LF as the line
    # separator instead and strip the trailing CR from the last column. Setting CR as the comment
    # character skips blank lines.
    reader = spark.read.options(header=True, escape='"', mode="FAILFAST")
    raw_df = reader.csv(path, multiLine=multiline, lineSep="\n", comment="\r")
    if not raw_df.columns:
        raise InvalidExportError(f"{path} has no header")
    if len(raw_df.inputFiles()) > 1 and not _headers_match(spark, path):
        raise InvalidExportError(f"the files of {path} have different headers")
    *other_cols, last_col = raw_df.columns
    trimmed_col = F.regexp_replace(quoted(last_col), r"\r\z", "").alias(
        last_col.removesuffix("\r")
    )
    return raw_df.select(*map(quoted, other_cols), trimmed_col).fillna("")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = True,
    keep_as_text: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files, enforcing `schema` if given and otherwise inferring types from all values."""
    raw_df = read_csv_text(spark, path, multiline)
    if schema is None:
        return cast_columns(
            raw_df, infer_types(raw_df) | dict.fromkeys(keep_as_text, "string")
        )
    enforce_schema(raw_df, schema)
    return cast_to_schema(raw_df, schema)


def csv_to_parquet(
    path: str,
    table: StoredTable,
    *,
    multiline: bool = True,
    keep_as_text: Sequence[str] = (),
    tags: Tags | None = None,
) -> None:
    """Overwrite a table with the full contents of CSV files, leaving it unchanged on failure."""
    df = read_csv(table.spark, path, multiline=multiline, keep_as_text=keep_as_text)
    table.replace(df, tags=tags)
