"""Readers for directories of CSV files of any size. Each file is either read in full or skipped entirely."""

import io
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_csv,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    shiftright,
    split,
    struct,
    transform,
    trim,
    url_decode,
    when,
    zeroifnull,
)

from swaymeter.operators.partitioning import get_num_partitions
from swaymeter.sources import files
from swaymeter.sources.scratch import materialize
from swaymeter.sources.tables import create_small_dataframe

# Quotes are escaped by doubling, whitespace is preserved, and timestamps without a time zone are UTC.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 1 << 33
HIDDEN_BLOCK_BYTES = 1 << 26
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def line_no(block_start: Column | str = "_metadata.file_block_start") -> Column:
    """Return an increasing, non-consecutive line number within a file, derived from each block's byte offset."""
    row_index = monotonically_increasing_id() % ROWS_PER_PARTITION
    return (shiftright(block_start, 10) * ROWS_PER_PARTITION + row_index).alias(
        "line_no"
    )


def parse_csv_fields(line_col: str, fields: Sequence[str]) -> Column:
    """Parse a line's leading fields into a struct of strings, null if empty or missing. Most lines only need a split."""

    def to_struct(parts: Column) -> Column:
        values = (get(parts, index) for index in range(len(fields)))
        return struct(
            *[
                when(value != "", value).alias(field)
                for field, value in zip(fields, values)
            ]
        )

    needs_csv_parser = col(line_col).contains('"') | col(line_col).contains("\0")
    parsed = from_csv(
        line_col, ", ".join(f"{field} string" for field in fields), CSV_DIALECT
    )
    # Passing the split through ``transform`` evaluates it once per line instead of once per field.
    return when(needs_csv_parser, parsed).otherwise(
        transform(array(split(line_col, ",")), to_struct)[0]
    )


def read_whole_files(
    spark: SparkSession, directory: str, suffix: str, fields: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed lines of files ending in ``suffix``, and the ``file_name`` of each unreadable file.

    Rows have ``file_name``, ``line_no`` and positional string ``fields``, all null if the line has too many fields.
    """
    lines_df, unreadable_df = read_lines(
        spark, directory, suffix, parse_csv_fields("line", [*fields, "surplus"])
    )
    field_cols = [
        when(isnull("row.surplus"), col("row")[field]).alias(field) for field in fields
    ]
    return lines_df.select("file_name", "line_no", *field_cols), unreadable_df


def join_file_metadata(lines_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Join lines to metadata on ``file_name``, adding the block to the join key to avoid skew from large files."""
    with_block_df = lines_df.withColumn(
        "_block", expr(f"line_no div {ROWS_PER_PARTITION}")
    )
    blocks_df = materialize(
        with_block_df.select("file_name", "_block")
        .distinct()
        .join(metadata_df, "file_name")
    )
    return with_block_df.join(blocks_df, ["file_name", "_block"]).drop("_block")


def read_lines(
    spark: SparkSession, directory: str, suffix: str, parse_expr: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`read_whole_files`, but return each non-blank ``line`` as ``row``, applying ``parse_expr`` if given.

    A file that yields fewer bytes than its size is treated as unreadable, and all of its lines are dropped.
    """
    glob_options = {"pathGlobFilter": f"*{suffix}"}
    # Spark percent-encodes the file name as a URI path, where a plus sign must not be decoded as a space.
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    file_name = (
        when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")
    )
    lines_df = spark.read.options(
        **glob_options, ignoreCorruptFiles=True, lineSep="\n"
    ).text(directory)
    lines_df = lines_df.select(
        file_name, col("_metadata.file_block_start").alias("block_start"), "value"
    )
    files_df = (
        spark.read.format("binaryFile")
        .options(**glob_options)
        .load(directory)
        .select(file_name, "length")
    )
    if hidden_sizes := files.list_file_sizes(
        spark, directory, "[._]*" + suffix
    ) | _get_hidden_file_sizes(spark, directory, suffix):
        lines_df = lines_df.union(
            _read_hidden_file_lines(
                spark, files.resolve_executor_uri(spark, directory), hidden_sizes
            )
        )
        sizes = [(path.rsplit("/", 1)[1], size) for path, size in hidden_sizes.items()]
        files_df = files_df.union(
            create_small_dataframe(spark, sizes, "file_name string, length bigint")
        )

    lines_df = materialize(
        lines_df.select(
            "file_name", "block_start", explode(split("value", "\r")).alias("line")
        ).select(
            "file_name",
            line_no("block_start"),
            (octet_length("line") + 1).alias("n_bytes"),
            when(
                trim("line") != "", col("line") if parse_expr is None else parse_expr
            ).alias("row"),
        )
    )
    sizes = files_df.join(
        lines_df.groupBy("file_name").agg(F.sum("n_bytes").alias("read")),
        "file_name",
        "left",
    )
    is_incomplete = zeroifnull(col("read") + len(_BYTE_ORDER_MARK)) < col("length")
    unreadable_df = materialize(sizes.where(is_incomplete).select("file_name"))
    if not unreadable_df.isEmpty():
        lines_df = lines_df.join(unreadable_df, "file_name", "left_anti")
    return (
        lines_df.where("row IS NOT NULL").select("file_name", "line_no", "row"),
        unreadable_df,
    )


def _get_hidden_file_sizes(
    spark: SparkSession, directory: str, suffix: str
) -> dict[str, int]:
    return (
        files.list_file_sizes(spark, directory, suffix)
        if suffix.startswith((".", "_"))
        else {}
    )


def _read_hidden_file_lines(
    spark: SparkSession, directory: str, sizes: dict[str, int]
) -> DataFrame:
    """Read the lines of files whose names start with ``_`` or ``.``, which Spark's built-in readers skip."""
    block_size, sizes = HIDDEN_BLOCK_BYTES, {
        f"{directory}/{path.rsplit('/', 1)[1]}": size for path, size in sizes.items()
    }
    blocks = [
        (path, start, start + block_size)
        for path, size in sizes.items()
        for start in range(0, size, block_size)
    ]
    blocks = create_small_dataframe(
        spark, blocks, "path string, start bigint, end bigint"
    )
    lines_df = blocks.repartition(get_num_partitions(blocks)).mapInArrow(
        _read_blocks, "name string, start bigint, line binary"
    )
    return lines_df.withColumn("line", col("line").cast("string"))


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, start, end in (
        block.values() for batch in batches for block in batch.to_pylist()
    ):
        dir_uri, file_name = path.rsplit("/", 1)
        filesystem, dir_path = fs.FileSystem.from_uri(dir_uri)
        # An I/O error leaves the byte count short, so ``read_lines`` skips and reports the whole file.
        with suppress(OSError), io.BufferedReader(
            filesystem.open_input_file(f"{dir_path}/{file_name}")
        ) as file:
            for lines in batched(_read_lines_in_range(file, start, end), 1 << 14):
                yield pa.record_batch(
                    {
                        "name": [file_name] * len(lines),
                        "start": [start] * len(lines),
                        "line": lines,
                    }
                )


def _read_lines_in_range(
    file: io.BufferedReader, start: int, end: int
) -> Iterator[bytes]:
    file.seek(max(start - 1, 0))
    offset = start and start - 1 + len(file.readline())
    while offset < end and (line := file.readline()):
        yield (line if offset else line.removeprefix(_BYTE_ORDER_MARK)).removesuffix(
            b"\n"
        )
        offset += len(line)
