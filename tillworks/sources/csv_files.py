"""Readers for the shop's CSV dialect: a header row, double-quoted fields, and quotes escaped by doubling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_csv,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    startswith,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillworks.errors import SourceError
from tillworks.functions.numbers import null_to_zero
from tillworks.operators.joins import materialize_join_side

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A null sentinel that never occurs in text distinguishes a quoted empty field ("") from an unquoted one (null).
_READ_OPTIONS = {**CSV_DIALECT, "nullValue": "\uffff"}
# An unescaped quote with text on both sides, as in `5" disk`, neither opens nor closes a field.
_FIELD_QUOTE_PATTERN = r'"(?:(?<![^,"]")|(?![^,"\r]))'
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read files that share one header, one task for each. That suits files that Spark's tasks wrote.

    Without `schema`, every column is text; none is inferred.
    """
    return spark.read.options(**_READ_OPTIONS).csv(
        path, schema=schema, multiLine=True, enforceSchema=False
    )


def read_large_csv(spark: SparkSession, path: str, row_number_col: str) -> DataFrame:
    """Read files that share one header, in splits of any file, although quoted fields may hold line breaks.

    A line begins a record if an even number of quotes came before it. A first, narrow pass counts the
    quotes and records before each split. Every column is text, and `row_number` counts the records from
    1 in the order of the files' names. Blank lines are skipped.

    Both passes must see the same splits, whose size follows the number of cores unless the session sets
    `spark.sql.files.minPartitionNum`. If it does not, that is set to the present number.
    """
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    columns = read_csv(spark, path).columns
    line = col("value")
    quote_parity = when(
        line.contains('"'), regexp_count(line, lit(_FIELD_QUOTE_PATTERN)) % 2
    ).otherwise(0)
    split = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
    )
    lines = spark.read.text(path, lineSep="\n").select(
        line,
        split.alias("split"),
        monotonically_increasing_id().alias("place"),
        quote_parity.alias("odd"),
    )
    running_window = (
        Window.partitionBy("split")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = lines.withColumn("filled", ~line.isin("", "\r"))
    lines = lines.withColumn(
        "phase", (F.sum("odd").over(running_window) - col("odd")) % 2
    )

    split_error = raise_error(
        f"The settings that split {path} changed after it was opened; open it again."
    )
    starts_record = col("phase") == coalesce("first_phase", split_error)
    record_num = col("records_before") + count_if(starts_record).over(running_window)
    joined = lines.join(_compute_split_offsets(lines, path), "split", "left").where(
        col("filled") | ~starts_record
    )
    numbered = joined.select(
        "*",
        record_num.alias("number"),
        (starts_record & (col("odd") == 0)).alias("is_whole"),
    )
    record_key = ["number", "header", "file_number"]
    fragments = array_sort(collect_list(struct("split.start", "place", "value")))
    multiline_records = (
        numbered.where("NOT is_whole")
        .groupBy(*record_key)
        .agg(array_join(fragments["value"], "\n"))
    )
    records = (
        numbered.where("is_whole").select(*record_key, line).union(multiline_records)
    )

    fields = _fields(len(columns))
    header_error = raise_error(f"The files in {path} do not share one header.")
    is_after_header = col("number") != col("header")
    is_data_row = (
        when(is_after_header, True)
        .when(_header_matches(fields, columns), False)
        .otherwise(header_error)
    )
    rows = records.where(is_data_row).select(
        fields.alias("fields"), col("number") - col("file_number")
    )
    return rows.select("fields.*", rows[1]).toDF(*columns, row_number_col)


def _compute_split_offsets(lines: DataFrame, path: str) -> DataFrame:
    """Return each split's initial quote parity, preceding record count, file number and header record number."""
    counts_by_parity = array(
        *(expr(f"count_if(filled AND phase = {parity})") for parity in (0, 1))
    )
    split_stats = lines.groupBy("split").agg(
        F.sum("odd").alias("odd"), counts_by_parity.alias("begun")
    )
    file_window = Window.partitionBy("split.file")
    global_window = Window.orderBy("split")
    record_count = get("begun", col("first_phase").cast("int"))
    offsets = materialize_join_side(
        split_stats.withColumn(
            "first_phase",
            (F.sum("odd").over(file_window.orderBy("split")) - col("odd")) % 2,
        )
        .withColumn(
            "records_before",
            null_to_zero(F.sum(record_count).over(global_window)) - record_count,
        )
        .withColumn(
            "file_number", count_if(col("split.start") == 0).over(global_window)
        )
        .withColumn("header", F.min("records_before").over(file_window) + 1)
        .withColumn("is_open", F.sum("odd").over(file_window) % 2 == 1)
    )
    if not offsets.where("is_open").isEmpty():
        raise SourceError(f"A quoted field in {path} is never closed.")
    return offsets.select(
        "split", "first_phase", "records_before", "file_number", "header"
    )


def _fields(num_fields: int) -> Column:
    """Parse the first `num_fields` fields of the record in `value`, stripping any trailing carriage return."""
    record = expr("if(endswith(value, '\\r'), left(value, length(value) - 1), value)")
    return from_csv(
        record, ", ".join(f"field_{i} string" for i in range(num_fields)), _READ_OPTIONS
    )


def _header_matches(fields: Column, columns: list[str]) -> Column:
    """Check a header against `columns` by prefix, because Spark appends an index to blank or duplicate names."""
    matches = (
        startswith(lit(name.lower()), lower(fields[f"field_{i}"]))
        for i, name in enumerate(columns)
    )
    return ~array_contains(array_compact(array(lit(True), *matches)), False)
