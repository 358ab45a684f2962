"""File sinks and sources: CSV export and load, atomic table writes, clustered rewrites.

Writers run one task per partition, so a table is written in parallel
chunks. Counts come from an :class:`~pyspark.sql.Observation` collected
while the data is written, not from a second pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators.base import durable

# CSV dialect: header line, '"' quotes, quotes doubled inside quoted fields,
# NULL and empty strings as empty fields, spaces kept as they are, times in
# ISO form.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def _observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def export_csv(df: DataFrame, path: str, header: bool = True) -> int:
    """Write ``df`` as CSV files under ``path`` and return the number of data rows.

    NULL and empty strings are empty fields; a field holding the separator,
    a quote or a line break is quoted with its quotes doubled; leading and
    trailing spaces are kept. Every part file starts with the header.
    """
    observed, obs = _observed_count(df, f"export-{uuid.uuid4().hex}")
    opts = dict(CSV_OPTIONS, header="true" if header else "false")
    observed.write.mode("errorifexists").options(**opts).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = False,
             multiline: bool = True, fail_fast: bool = True) -> DataFrame:
    """Read CSV with a declared schema, no inference; an unparsable record fails the read.

    ``multiline`` lets a quoted field hold line breaks; :func:`csv_records`
    then finds the records first. Without it every line is a record.
    """
    opts = dict(CSV_OPTIONS, header="true" if header else "false")
    opts["mode"] = "FAILFAST" if fail_fast else "PERMISSIVE"
    if not multiline:
        return spark.read.schema(schema).options(**opts, enforceSchema="true").csv(path)
    ddl = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    records = csv_records(spark, path, header)
    return records.select(F.from_csv("record", ddl, dict(opts, multiLine="true")).alias("_row")).select("_row.*")


def csv_records(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """The records of CSV files as text (``record``), found by many tasks together even in one large file.

    Quotes come in pairs, doubled ones included, so a line break belongs to a
    field if the quotes before it are odd in number. Spark reads files in byte
    ranges (``spark.sql.files.maxPartitionBytes``). Each range counts its lines
    with an odd number of quotes; added up over the ranges before it, these
    counts tell which lines open a record of several lines (the first, third
    and so on of a file) and which close it. All other lines outside such pairs
    are records by themselves.

    A quote that is never closed is an error, as are quotes in an unquoted
    field unless they are even in number. Blank lines between records are
    skipped; with ``header`` the first line of every file is, too.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
        "value",
        (quotes % 2).alias("_odd"),
    )
    own = Window.partitionBy("_file", "_block").orderBy("_line")
    lines = lines.withColumns({
        "_own": F.sum("_odd").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)), "_number": F.row_number().over(own),
    }).transform(durable)
    ranges = lines.groupBy("_file", "_block").agg(F.sum("_odd").alias("_all"))
    upto = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.withColumn("_upto", F.sum("_all").over(upto)).transform(durable)  # one row per range
    unclosed = ranges.groupBy("_file").agg(F.sum("_all").alias("_all")).filter("_all % 2 = 1").first()
    if unclosed:
        raise ValueError(f"a quoted field is never closed in {unclosed._file}")
    if header:
        lines = lines.filter("_block > 0 or _number > 1")
    lines = lines.join(ranges, ["_file", "_block"]).withColumn("_seen", F.col("_own") + F.col("_upto") - F.col("_all"))
    alone = (F.col("_seen") % 2 == 0) & (F.col("_odd") == 0)
    in_order = F.array_sort(F.collect_list(F.struct("_block", "_line", "value")))
    joined = lines.filter(~alone).groupBy("_file", F.floor((F.col("_seen") + 1) / 2).alias("_pair")).agg(
        F.array_join(F.transform(in_order, lambda x: x["value"]), "\n").alias("value")
    )
    records = lines.filter(alone).select("value").unionByName(joined.select("value"))
    return records.select(F.regexp_replace("value", "\\r$", "").alias("record")).filter("record != ''")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partitions: int | None = None) -> int:
    """Write ``df`` as a new table at ``path`` in parallel chunks; return the row count.

    The data goes to a staging folder beside ``path`` first and is renamed
    into place only after every task and the job commit succeeded, so a
    failed write leaves nothing at ``path``. ``partitions`` sets the number
    of chunks (files); by default the input's partitioning is kept.
    """
    spark = df.sparkSession
    fs, target = _jvm_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    data = df.repartition(partitions) if partitions else df
    observed, obs = _observed_count(data, f"write-{uuid.uuid4().hex}")
    observed.write.mode("errorifexists").format(fmt).save(staging)
    _, staged = _jvm_path(spark, staging)
    if not fs.rename(staged, target):
        raise OSError(f"could not move {staging} to {path}")
    return int(obs.get["rows"])


def cluster_table(df: DataFrame, path: str, time_column: str, sort_by: list[str], bloom: list[str] | None = None,
                  partition_column: str = "month", partitions: int | None = None) -> None:
    """Rewrite ``df`` at ``path`` partitioned by month of ``time_column`` and sorted by ``sort_by``.

    Rows are range-partitioned on (month, sort keys) so that each file holds
    a narrow, sorted slice of one month: a filter on the month prunes
    folders, and one on the first sort key skips files and row groups by
    their min/max statistics (and by Parquet bloom filters on ``bloom``).
    The stored rows equal the input rows; only the layout changes.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    month = F.trunc(F.to_date(F.col(time_column)), "month")
    laid = (
        df.withColumn(partition_column, month)
        .repartitionByRange(n, partition_column, *sort_by)
        .sortWithinPartitions(partition_column, *sort_by)
    )
    writer = laid.write.mode("errorifexists").partitionBy(partition_column)
    for c in bloom or []:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def _as_number(df: DataFrame, column: str) -> Column:
    """A number that sorts like the column, from the first six bytes of a string."""
    kind = dict(df.dtypes)[column]
    if kind == "string":
        start = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0")
        return F.conv(start, 16, 10).cast("double")
    if kind == "date":
        return F.unix_date(column).cast("double")
    if kind.startswith("timestamp"):
        return F.date_diff(F.to_date(column), F.lit("1970-01-01")) + F.hour(column) / 24.0
    return F.col(column).cast("double")


def interleaved_key(df: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """A sort key that keeps rows close together that are close in all of ``columns``.

    Each column is cut into at most ``2 ** bits`` parts of about equally many
    rows (NULL in the first), and the bits of the parts' numbers take turns, the
    highest first.
    """
    numbers = [_as_number(df, c) for c in columns]
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(n, parts).alias(f"_{i}") for i, n in enumerate(numbers)]).first()
    key = F.lit(0).cast("bigint")
    for i, number in enumerate(numbers):
        bounds = F.array(*[F.lit(c) for c in cuts[i] or []]).cast("array<double>")
        part = F.when(number.isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b < number))).cast("bigint")
        for bit in range(bits):
            key = key + F.shiftleft(F.shiftright(part, bit).bitwiseAND(F.lit(1)), bit * len(columns) + len(columns) - 1 - i)
    return key


def interleave_table(df: DataFrame, path: str, columns: list[str], partitions: int | None = None) -> None:
    """Rewrite ``df`` at ``path`` so that lookups by any one of ``columns``, or by several, read few files.

    A table sorted by one column skips files only in lookups by that column.
    Here every file holds a small range of each (see :func:`interleaved_key`),
    which Parquet's statistics show to a scan. The stored rows equal the input.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", interleaved_key(df, columns))
    laid = keyed.repartitionByRange(n, "_key", *columns).sortWithinPartitions("_key", *columns)
    laid.drop("_key").write.mode("errorifexists").parquet(path)
