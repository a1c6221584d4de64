"""Read and write raw CSV snapshots.

Spark's CSV reader applies one column order to all files and doesn't number records. Snapshot
columns vary between files, and record order determines a listing's first occurrence, so this
module parses records and fields itself using built-in functions.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resaleworks.functions.text import extract_group
from resaleworks.runtime import (
    with_columns_evaluated_once,
    has_few_splits,
    materialize,
    repartition_to_cores,
)
from resaleworks.schemas import LISTING_SCHEMA, LISTING_FIELDS, LISTING_TEXT_FIELDS

# Sort key that defines a listing's first occurrence across files; file names contain the date.
FILE_ORDER = ("file_name", "file_id", "record_no")
# Records from files above this size are rebalanced across tasks.
LARGE_FILE_BYTES = 8 * 2**20

_QUOTED = r'"(?:[^"]++|"")*+"?'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_BYTE_ORDER_MARK = "\ufeff"
_PARTITION_COLUMNS = ("crawl_mode", "snapshot_date", "crawl_id")

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def filter_snapshots_by_mode(files: DataFrame, mode: str = "sold") -> DataFrame:
    """Filter a DataFrame of files to the snapshots for `mode`, excluding backups and notes."""
    name = F.col("file_name")
    snapshots = files.filter(name.startswith(f"phones_{mode}_") & name.endswith(".csv"))
    if snapshots.isEmpty():
        raise FileNotFoundError(
            f"No file is named phones_{mode}_*.csv; harvest some pages first."
        )
    return snapshots


def read_snapshot_files(
    spark: SparkSession, source: str | Sequence[str], mode: str = "sold"
) -> DataFrame:
    """Read the snapshots for `mode` from a directory, or a list of paths regardless of name.

    Returns one row per record rather than each file's `content`. Files are read line by line, so
    they can be any size. Files with no records are omitted.
    """
    reader = spark.read.format("text").options(recursiveFileLookup=True, lineSep="\n")
    if isinstance(source, str):
        reader = reader.option("pathGlobFilter", f"phones_{mode}_*.csv")
    try:
        text_df = reader.load(source if isinstance(source, str) else list(source))
    except AnalysisException as error:
        raise FileNotFoundError(
            f"Can't read snapshots from {source}: {error}"
        ) from error
    if not source or text_df.isEmpty():
        raise FileNotFoundError(
            f"No snapshot such as phones_{mode}_*.csv was found in {source}."
        )
    lines = text_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    return materialize(_assemble_records(lines).hint("rebalance"))


def parse_snapshot_records(files: DataFrame) -> DataFrame:
    """Parse each CSV record into the 13 listing fields, resolved against its own file's header."""
    if "record" in files.columns:
        records = files.filter("number > 0")
    elif has_few_splits(files):
        records = repartition_to_cores(_split_records(files))
    else:
        # Quoting forces one task per file to find record boundaries; fields can parse in parallel.
        is_large = F.octet_length("content") > LARGE_FILE_BYTES
        large_file_records = _split_records(files.filter(is_large)).hint("rebalance")
        records = _split_records(files.filter(~is_large)).union(large_file_records)
    raw_values = {
        name: F.expr(f"nullif(get(fields, get(places, {index}) - 1), '')")
        for index, name in enumerate(LISTING_FIELDS)
    }
    return with_columns_evaluated_once(
        records, {"fields": _fields(F.col("record"))}
    ).select(
        "file_id",
        "file_name",
        F.col("number").cast("bigint").alias("record_no"),
        *[raw_values[name].alias(name) for name in LISTING_TEXT_FIELDS],
        extract_group(raw_values["page"], r"\A([0-9]{1,9})\z")
        .cast("int")
        .alias("page"),
    )


def write_snapshots(listings: DataFrame, folder: str) -> None:
    """Write harvested listings as CSV, partitioned by mode, date and crawl.

    A snapshot becomes visible only once complete and overwrites only the same crawl's partition.
    `query_ord` and `place` are stored with the listing fields to preserve the harvest order.
    """
    (
        listings.select(*_PARTITION_COLUMNS, *LISTING_FIELDS, "query_ord", "place")
        .hint("rebalance", *_PARTITION_COLUMNS)
        .write.partitionBy(*_PARTITION_COLUMNS)
        .options(**CSV_OPTIONS, quoteAll=True, partitionOverwriteMode="dynamic")
        .mode("overwrite")
        .csv(f"{folder}/snapshots")
    )


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read all snapshots written to `folder` by `write_snapshots`."""
    partition_schema = "crawl_mode string, snapshot_date date, crawl_id bigint"
    reader = spark.read.schema(
        f"{LISTING_SCHEMA}, query_ord int, place int, {partition_schema}"
    )
    return reader.options(**CSV_OPTIONS, multiLine=True).csv(f"{folder}/snapshots")


def _split_records(files: DataFrame) -> DataFrame:
    """Split files into one row per non-header `record`, with field positions in `places`."""
    text = F.regexp_replace("content", rf"\A{_BYTE_ORDER_MARK}", "")
    split_df = with_columns_evaluated_once(
        files, {"records": F.regexp_extract_all(text, F.lit(_RECORD), 0)}
    )
    return (
        split_df.withColumn("places", _field_positions(F.get("records", 0)))
        .select(
            "file_id",
            "file_name",
            "places",
            F.posexplode("records").alias("number", "record"),
        )
        .filter("number > 0")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records like those of `_split_records`, keeping the header as number 0.

    Each line either sets the open-quote state on its own, or preserves or toggles the previous
    state. Running aggregates compute the state for all lines in one sorted pass per file, holding
    at most one record at a time.
    """
    file_window = Window.partitionBy("file_id").orderBy("file_block_start", "place")
    cumulative = file_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens_quote, stays_open = (
        F.concat(F.lit(s), "line").rlike(_ENDS_IN_QUOTES) for s in ("", '"')
    )
    # On the last line, the remainder is the BOM size (0 or 3), minus 1 if the newline is missing.
    remaining_bytes = F.col("file_size") - F.sum(F.octet_length("line") + 1).over(
        cumulative
    )
    lacks_newline = F.isnull(F.lead("place").over(file_window)) & remaining_bytes.isin(
        -1, 2
    )
    toggles = F.expr("opens AND NOT stays_open")
    resets = F.expr("opens = stays_open")
    base_state = F.last(F.when(resets, F.col("opens") != F.col("flipped")), True).over(
        cumulative
    )
    is_continuation = F.lag("is_open", 1, False).over(file_window)
    record_lines = F.sort_array(
        F.collect_list(F.struct("file_block_start", "place", "line"))
    )["line"]
    record_window = Window.partitionBy("file_id").orderBy("number")
    header_positions = F.when(F.col("number") == 0, _field_positions(F.col("record")))
    return (
        lines.withColumns({"opens": opens_quote, "stays_open": stays_open})
        .withColumn("flipped", F.count_if(toggles).over(cumulative) % 2 == 1)
        .withColumn("line", F.concat("line", F.when(lacks_newline, "").otherwise("\n")))
        .withColumn("is_open", F.coalesce(base_state, F.lit(False)) != F.col("flipped"))
        .withColumn("goes_on", is_continuation)
        .filter(F.col("goes_on") | ~F.col("line").isin("", "\n", "\r\n"))
        .withColumn("number", F.count_if(~F.col("goes_on")).over(cumulative) - 1)
        .groupBy("file_id", "file_name", "number")
        .agg(
            F.regexp_extract(F.array_join(record_lines, ""), _RECORD, 0).alias("record")
        )
        .withColumn("places", F.first(header_positions).over(record_window))
    )


def _field_positions(header: Column) -> Column:
    """Return the 1-based position of each listing field in the header, or 0 if it is absent."""

    def find_positions(names: Column) -> Column:
        return F.array(
            *[F.array_position(names, field).cast("int") for field in LISTING_FIELDS]
        )

    return F.transform(F.array(_fields(header)), find_positions)[0]


def _fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})")
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    """Unquote a CSV field, preserving any malformed text after the closing quote."""
    inner = F.regexp_extract(field, r'\A"((?:[^"]++|"")*+)', 1)
    suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
    unquoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
