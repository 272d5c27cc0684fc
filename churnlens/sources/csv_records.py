"""Read CSV records as text, keeping files splittable even when they have multiline records.

Spark's multiline CSV mode reads each file in one task, and an unclosed quote consumes the rest of
the file. Here a line continues a multiline record if an odd number of quotes precedes it in its
file, which each input split can determine from one count per preceding split.
"""

from collections.abc import Callable, Sequence
from typing import TypeVar
from urllib.parse import unquote

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError, MissingDataError
from churnlens.session import checkpoint_frame

Result = TypeVar("Result")

# Unicode reserves this code point for internal use, so this delimiter never splits a real line.
_UNUSED_SEPARATOR = chr(0xFDD0)
_SPLIT_KEY = ["file", "split"]


def list_csv_files(spark: SparkSession, path: str) -> list[str]:
    """List the input files at ``path``, which may be a file or a directory."""
    try:
        files = _read_lines(spark, [path]).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    if not files:
        raise MissingDataError(f"There is no CSV file at {path}.")
    return sorted(map(unquote, files))


def _read_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    return spark.read.text(list(files), lineSep="\n")


def _has_odd_quotes(line: Column) -> Column:
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def _strip_carriage_return(text: Column) -> Column:
    stripped = text.substr(F.lit(1), F.length(text) - 1)
    return F.when(text.endswith("\r"), stripped).otherwise(text).alias("record")


def _read_single_line_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read one record per line, using the CSV source since the text source cannot skip headers."""
    options = {"header": True, "sep": _UNUSED_SEPARATOR, "quote": "", "lineSep": "\n"}
    lines = spark.read.csv(list(files), "line string", mode="FAILFAST", **options)
    return lines.select(_strip_carriage_return(F.col("line")))


def _read_multiline_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    line = F.col("value")
    odd_quotes = F.col("odd")
    odd_lines_before = F.col("odd_before")
    lines = checkpoint_frame(
        _read_lines(spark, files).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            _has_odd_quotes(line).cast("int").alias("odd"),
            line,
        )
    )
    header_position = F.min(
        F.when((F.col("split") == 0) & line.rlike(r"\S"), F.col("place"))
    )
    file_window = Window.partitionBy("file").orderBy("split")
    split_stats = checkpoint_frame(
        lines.groupBy(_SPLIT_KEY)
        .agg(F.sum(odd_quotes).alias("odd_here"), header_position.alias("header_place"))
        .withColumn(
            "odd_before", F.sum("odd_here").over(file_window) - F.col("odd_here")
        )
    )
    unbalanced_files = (
        split_stats.groupBy("file")
        .agg(F.sum("odd_here").alias("odd"))
        .filter(odd_quotes % 2 == 1)
    )
    if unbalanced_file := unbalanced_files.first():
        raise InvalidInputError(f"A quote is left open in {unbalanced_file['file']}.")

    # Safe to broadcast: one row per split, like the split list that Spark already keeps in memory.
    annotated_lines = lines.join(F.broadcast(split_stats), _SPLIT_KEY).withColumn(
        "is_header", F.col("place").eqNullSafe(F.col("header_place"))
    )
    has_no_multiline = (F.col("odd_here") == 0) & (odd_lines_before % 2 == 0)
    running_odd_lines = odd_lines_before + F.sum(odd_quotes).over(
        Window.partitionBy(_SPLIT_KEY).orderBy("place")
    )
    multiline_id = F.when(
        (odd_quotes == 1) | (running_odd_lines % 2 == 1), F.ceil(running_odd_lines / 2)
    )
    multiline_candidates = annotated_lines.filter(~has_no_multiline).withColumn(
        "spanning", multiline_id
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", line)))
    multiline_records = (
        multiline_candidates.filter(F.col("spanning").isNotNull())
        .groupBy("file", "spanning")
        .agg(F.array_join(sorted_lines["value"], "\n"), F.bool_or("is_header"))
        .drop("file", "spanning")
    )
    records = (
        annotated_lines.filter(has_no_multiline)
        .select(line, "is_header")
        .union(
            multiline_candidates.filter(F.col("spanning").isNull()).select(
                line, "is_header"
            )
        )
        .union(multiline_records)
    )
    return records.filter(~F.col("is_header") & line.rlike(r"\S")).select(
        _strip_carriage_return(line)
    )


def read_records(
    spark: SparkSession, files: Sequence[str], multiline: bool
) -> DataFrame:
    """Return the text of every ``record`` after each file's header, skipping blank lines.

    Without ``multiline`` each line is a record, so a multiline record appears as malformed quoting.
    With it, line breaks inside quotes are preserved, and an unclosed quote is an error.
    """
    return (
        _read_multiline_records(spark, files)
        if multiline
        else _read_single_line_records(spark, files)
    )


def load_with_multiline_fallback(
    spark: SparkSession, path: str, load: Callable[[bool], Result]
) -> Result:
    """Try single-pass ``load(False)``, falling back to ``load(True)`` only if quotes span lines."""
    try:
        return load(False)
    except SparkRuntimeException:
        if _read_lines(spark, [path]).filter(_has_odd_quotes(F.col("value"))).isEmpty():
            raise
    return load(True)
