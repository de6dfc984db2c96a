"""Read a folder of CSV files into records, supporting quoted line breaks while keeping large files splittable.

Spark's `multiLine` option reads a whole file in one task. This module reads files as lines, in blocks. A line starts
inside a quoted field if and only if an odd number of quotes precede it in its file. That count is a running sum
within the block plus the totals of earlier blocks. Only the lines of multi-line records are shuffled.

Each file's line ending (LF or CRLF) is detected from its header. Line breaks inside quotes are preserved.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffhouse.functions.text import count_occurrences
from staffhouse.operators.lookup import broadcast_if_small, skew_join
from staffhouse.sources.csv_records import HEADER_NO, is_well_formed, separator_count
from staffhouse.sources.filesystem import Location
from staffhouse.sources.scratch import materialize, new_scratch_folder
from staffhouse.sources.tables import STAGING_COLUMNS

# Paths that Spark's file readers silently skip.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]|\._COPYING_(/|$)")
_VALID_RECORD_CONDITION = f"sum(odd) = 2 AND count(commas) = count(*) AND sum(commas) = {len(STAGING_COLUMNS) - 1}"
_MAX_BROADCAST_BLOCKS = 1_000_000


@dataclass(frozen=True)
class CsvFolder:
    """`files` lists each `file_name`, relative to the folder, and its `line_ending` (null for an empty file).

    `records` has `file_name`, `record_no`, `record_text` and `well_formed`. `record_no` is the record's starting line
    number. Lines spanned by an unbalanced quote are returned individually rather than merged into a record, so the
    lines containing such a quote are marked as malformed.
    """

    files: DataFrame
    records: DataFrame


def read_csv_folder(spark: SparkSession, folder: str) -> CsvFolder:
    """Recursively read all UTF-8 files in `folder`, regardless of file name."""
    files_df, paths = _list_files(spark, folder)
    raw_lines_df = materialize(_read_lines(spark, paths))
    blocks_df = materialize(_compute_block_offsets(raw_lines_df).join(files_df, "path"))
    headers_df = materialize(
        _inspect_headers(
            _apply_block_offsets(
                raw_lines_df, blocks_df.filter("open_header OR block = 0")
            )
        )
    )
    lines_df = _apply_block_offsets(
        raw_lines_df, materialize(blocks_df.join(headers_df, "file_name"))
    )

    # A malformed header with an open quote ends at its first line. In a CRLF file, a record keeps a trailing bare LF.
    is_header = F.col("line_no") == HEADER_NO
    lines_df = lines_df.withColumns(
        {
            "odd": F.when(F.col("cut") & is_header, 0).otherwise(F.col("odd")),
            "odd_before": F.col("odd_before") - (F.col("cut") & ~is_header).cast("int"),
        }
    )
    adjusted_line = F.when(
        F.col("has_cr") | F.col("is_last"), _strip_trailing_cr()
    ).otherwise(F.concat("line", F.lit("\n")))
    needs_cr = F.expr("crlf AND (odd_before + odd) % 2 = 0")
    lines_df = lines_df.withColumn(
        "line", F.when(needs_cr, adjusted_line).otherwise(F.col("line"))
    )

    is_multiline = F.expr("odd = 1 OR odd_before % 2 = 1")
    well_formed_expr = (
        "sound_alone AND if(crlf, has_cr OR is_last, NOT has_cr) AS well_formed"
    )
    single_line_df = lines_df.filter(~is_multiline).selectExpr(
        "file_name", "line_no AS record_no", "line AS record_text", well_formed_expr
    )
    line_endings_df = headers_df.selectExpr(
        "file_name", "if(crlf, 'CRLF', 'LF') AS line_ending"
    )
    return CsvFolder(
        files=files_df.select("file_name").join(line_endings_df, "file_name", "left"),
        records=single_line_df.unionByName(
            materialize(
                _assemble_multiline_records(materialize(lines_df.filter(is_multiline)))
            )
        ),
    )


def _list_files(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame mapping `file_name` to its read `path`, and the input paths. Hidden files are read from a copy."""
    root = Location(spark, folder)
    paths = [folder]
    path_by_name = {}
    for name, file in root.files().items():
        if _HIDDEN_PATH_PATTERN.search(name):
            paths.append(
                f"{new_scratch_folder(spark, 'hidden')}/copy{re.sub(r'[^A-Za-z0-9.]', '', name)[-20:]}"
            )
            file = file.copy_to(paths[-1])
        path_by_name[name] = file.uri_path()
    columns = {
        "file_name": pa.array(path_by_name.keys(), pa.string()),
        "path": pa.array(path_by_name.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)), paths


def _strip_trailing_cr() -> Column:
    return F.expr("if(has_cr, left(line, length(line) - 1), line)")


def _count_line_separators(line: Column) -> Column:
    """Count the separators in one line of a record, or return null if the line is malformed."""
    opening_quote, closing_quote = (
        F.expr(f"""repeat('"', ({count_expr}) % 2)""")
        for count_expr in ("odd_before", "odd_before + odd")
    )
    return separator_count(F.concat(opening_quote, line, closing_quote))


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines, flag those with an `odd` quote count, and count the flagged lines before each in its partition."""
    lines_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
        F.col("value").endswith("\r").alias("has_cr"),
        (count_occurrences(F.col("value"), '"') % 2).alias("odd"),
    )

    # A window function would shuffle all text for this running sum, even though the lines are already in order.
    def count_odd_lines(batches):
        running_total = 0
        for batch in batches:
            odd_flags = batch["odd"].to_numpy()
            yield batch.append_column(
                "odd_before",
                running_total + odd_flags.cumsum(dtype="int64") - odd_flags,
            )
            running_total += int(odd_flags.sum())

    counted_df = lines_df.mapInArrow(
        count_odd_lines, f"{lines_df.schema.toNullable().toDDL()}, odd_before bigint"
    )
    return counted_df.withColumn("sound_alone", is_well_formed(_strip_trailing_cr()))


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute per-block offsets that make `position` and `odd_before` relative to the start of the file."""
    file_window = Window.partitionBy("uri").orderBy("block")
    blocks_df = lines_df.groupBy("uri", "block").agg(
        F.count("*").alias("lines"),
        F.sum("odd").alias("odd_lines"),
        F.min("position").alias("first_position"),
        F.min("odd_before").alias("first_odd_before"),
        F.min_by("odd", "position").alias("first_odd"),
    )
    return blocks_df.select(
        "uri",
        F.regexp_replace("uri", "^[^/]*(//[^/]*)?", "").alias("path"),
        "block",
        (
            F.sum("lines").over(file_window)
            - F.col("lines")
            + 1
            - F.col("first_position")
        ).alias("line_shift"),
        (
            F.sum("odd_lines").over(file_window)
            - F.col("odd_lines")
            - F.col("first_odd_before")
        ).alias("odd_shift"),
        (F.first("first_odd").over(file_window) == 1).alias("open_header"),
        F.sum("lines").over(Window.partitionBy("uri")).alias("last_line"),
    )


def _apply_block_offsets(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    joined_df = lines_df.join(
        broadcast_if_small(blocks_df, _MAX_BROADCAST_BLOCKS), ["uri", "block"]
    )
    line_no = F.expr("position + line_shift")
    odd_before = F.expr("odd_before + odd_shift")
    adjusted_columns = {
        "line_no": line_no,
        "is_last": line_no == F.col("last_line"),
        "odd_before": odd_before,
    }
    return joined_df.withColumns(adjusted_columns).drop(
        "uri", "path", "position", "line_shift", "odd_shift", "last_line"
    )


def _inspect_headers(lines_df: DataFrame) -> DataFrame:
    """Detect whether each file's header ends in CRLF (`crlf`) and is truncated to a line with an open quote (`cut`).

    A header may contain any text, but it spans multiple lines only if they form a well-formed record together and
    none of them is well-formed on its own.
    """
    header_lines_df = lines_df.filter(
        f"line_no = {HEADER_NO} OR open_header AND odd_before = 1"
    )
    is_valid_multiline = f"({_VALID_RECORD_CONDITION} AND NOT bool_or(sound_alone))"
    return (
        header_lines_df.withColumn(
            "commas", _count_line_separators(_strip_trailing_cr())
        )
        .groupBy("file_name")
        .agg(
            F.expr(f"bool_or(open_header) AND {is_valid_multiline} IS NOT TRUE AS cut"),
            F.expr(
                f"if({is_valid_multiline}, max_by(has_cr, line_no), min_by(has_cr, line_no)) AS crlf"
            ),
        )
    )


def _assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Assemble multi-line records. Lines are validated first, so an unclosed quote cannot merge unrelated lines."""
    fragments_df = lines_df.withColumns(
        {
            "span": F.expr("odd_before DIV 2"),
            "commas": _count_line_separators(F.col("line")),
        }
    )
    spans_df = fragments_df.groupBy("file_name", "span").agg(
        F.expr(f"if({_VALID_RECORD_CONDITION}, min(line_no), NULL) AS first_line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        skew_join(fragments_df, spans_df, ["file_name", "span"])
        .groupBy("file_name", F.coalesce("first_line", "line_no").alias("record_no"))
        .agg(F.array_join(sorted_lines, "\n").alias("record_text"))
        .withColumn("well_formed", is_well_formed(F.col("record_text")))
    )
