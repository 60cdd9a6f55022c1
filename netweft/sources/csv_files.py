"""Strict reader for CSV files with one record per line.

Spark's CSV reader either fails the whole load on one bad header or silently loads swapped columns,
and it accepts unescaped quotes. This module validates each file's header separately and each line
against the declared schema, and only passes well-formed lines to Spark's CSV parser. Files are
read as splittable text, so large files are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    struct,
    when,
)

from netweft.functions.numbers import integer_divide
from netweft.operators.joins import join_lookup, union_by_name
from netweft.sources.files import SharedPath
from netweft.sources.schemas import Columns, to_ddl
from netweft.sources.scratch import materialize

BAD_HEADER = "bad_header"
MALFORMED_LINE = "malformed_line"
BAD_VALUE = "bad_value"

# Matches a quoted field with inner quotes doubled, or an unquoted field containing no quotes.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
# Required text format for each type. Casting then rejects overflows and invalid dates or times.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def write_files(
    lines_df: DataFrame, directory: str, lines_per_part: int = 250_000
) -> None:
    """Write rows of `file_name`, `line_no` and `line_text` as new CSV files in a directory.

    Each file becomes a partition directory `file_name=<name>`. As in Spark's own CSV output, large
    files are split into parts that each begin with the header, so they can be written in parallel.
    Readers strip a file's byte-order mark and each line's trailing carriage return, so text that
    already has one is written with a second to preserve it.
    """
    parts_df = lines_df.withColumn(
        "part", integer_divide(col("line_no"), lines_per_part)
    )
    headers_df = (
        parts_df.select("file_name", "part")
        .distinct()
        .join(lines_df.where(col("line_no") == 1), "file_name", "left")
        .fillna({"line_no": 1, "line_text": ""})
        .withColumn(
            "line_text", regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "$0$0")
        )
    )
    (
        headers_df.unionByName(parts_df.where(col("line_no") > 1))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(directory, lineSep="\r\n")
    )


def list_file_names(
    spark: SparkSession, directory: str, name_prefix: str = ""
) -> DataFrame:
    """Return the `file_name` of each file that `read_lines` would read, without opening any."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return _read_files(spark, directory, name_prefix, "binaryFile", schema).select(
        "file_name"
    )


def read_lines(
    spark: SparkSession,
    directory: str,
    name_prefix: str = "",
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read each file's non-empty data lines as `file_name`, `header` and `line_text`.

    The directory holds plain files or the partition directories created by `write_files`. Both LF
    and CRLF line endings are supported. If `only` is given, just those files are opened.
    """
    text_df = _read_files(spark, directory, name_prefix, "text", "value string")
    if only is not None:
        text_df = text_df.where(col("file_name").isin(list(only)))
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    lines_df = text_df.select(
        "file_name",
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        line_without_cr.alias("line_text"),
    )

    # A task reads its block sequentially, so the lowest ID in a file's first block is the header.
    headers_df = materialize(
        lines_df.where(col("offset") == 0)
        .withColumn("place", monotonically_increasing_id())
        .groupBy("path")
        .agg(min_by("line_text", "place").alias("header"))
    )
    with_header_df = join_lookup(
        lines_df.where(col("line_text") != ""), headers_df, ["path"]
    )
    equals_header = col("line_text") == col("header")
    repeated_headers_df = (
        with_header_df.where(equals_header)
        .groupBy("path", "file_name", "header", "line_text")
        .count()
        .where(col("count") > 1)
        .withColumn("copy", explode(sequence(lit(2), "count")))
    )
    data_lines_df = union_by_name(
        [with_header_df.where(~equals_header), repeated_headers_df]
    )
    return data_lines_df.select("file_name", "header", "line_text")


def header_matches(header: Column | str, columns: Columns) -> Column:
    """Return whether a header lists exactly the declared columns in order, ignoring case."""
    return lower(header).eqNullSafe(",".join(columns))


def parse_lines(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Parse `line_text` into a typed `record` and a `fault` code, which is null for valid lines."""
    is_well_formed = col("line_text").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(columns) - 1}}}\z"
    )
    string_schema = to_ddl(dict.fromkeys(columns, "string"))
    fields = when(is_well_formed, from_csv("line_text", string_schema, {"escape": '"'}))

    raw_values = {name: col("_fields")[name] for name in columns}
    typed_values = {
        name: raw_values[name].try_cast(data_type)
        for name, data_type in columns.items()
    }
    type_checks = [
        raw_values[name].isNull()
        | (
            raw_values[name].rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
            & typed_values[name].isNotNull()
        )
        for name, data_type in columns.items()
        if data_type != "string"
    ]
    all_values_valid = reduce(and_, type_checks, lit(True))
    fault = when(col("_fields").isNull(), MALFORMED_LINE).when(
        ~all_values_valid, BAD_VALUE
    )
    record = struct(*(value.alias(name) for name, value in typed_values.items()))
    # Use explode so that each line is parsed once. Otherwise Spark would inline the parsing into a
    # downstream filter, once for every field that the filter references.
    parsed_df = lines_df.withColumn("_fields", explode(array(fields)))
    return parsed_df.withColumns({"record": record, "fault": fault}).drop("_fields")


def _read_files(
    spark: SparkSession, directory: str, prefix: str, file_format: str, schema: str
) -> DataFrame:
    reader = spark.read.format(file_format).option("lineSep", "\n")
    if SharedPath(spark, f"{directory}/file_name=*").matches_any():
        files_df = reader.schema(f"{schema}, file_name string").load(directory)
    else:
        files_df = reader.load(directory).withColumn(
            "file_name", col("_metadata.file_name")
        )
    return files_df.where(col("file_name").startswith(prefix))
