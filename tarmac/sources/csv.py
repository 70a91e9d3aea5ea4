"""Header CSV ingest with columns matched by name.

Spark's CSV reader maps columns by position and takes one header for all files, so a
folder whose files order their columns differently would be silently mixed up. Here
each file's header line is read first (a few bytes per file), files are grouped by
header, every group is read by Spark's CSV reader with that header as its schema, and
the groups are combined by column name. The number of Spark reads is the number of
distinct headers, not the number of files.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.tables import (BOOKING_COLUMNS, BOOKING_TYPES, COORDINATE_COLUMNS,
                                   FLIGHT_COLUMNS, REQUIRED_FLIGHT_COLUMNS)


class MissingColumnsError(ValueError):
    """A CSV file lacks columns the job needs."""


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under a folder or glob, as Spark's file index lists them."""
    return sorted(spark.read.format("text").load(path).inputFiles())


def _first_line(spark: SparkSession, file: str) -> str:
    """The first line of a file, read through the cluster's Hadoop file system.

    Compressed files (.gz, .bz2, ...) are decompressed by the codec their name
    implies, as Spark's CSV reader does.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(file)
    stream = hpath.getFileSystem(conf).open(hpath)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
    if codec is not None:
        stream = codec.createInputStream(stream)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return "" if line is None else line
    finally:
        stream.close()


def file_headers(spark: SparkSession, files: list[str], sep: str) -> dict[str, list[str]]:
    """Header names of each file; empty files are left out."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        lines = list(pool.map(lambda f: _first_line(spark, f), files))
    headers = {}
    for file, line in zip(files, lines):
        line = line.removeprefix("\ufeff")  # byte-order mark
        if line.strip():
            headers[file] = next(csv.reader([line], delimiter=sep))
    return headers


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str], required: list[str],
                       sep: str = ",", null_value: str | None = None) -> DataFrame:
    """Read header CSV files as text columns ``columns``, matched by header name.

    A file lacking any ``required`` column stops the job with an error naming the
    file and the missing columns. Columns a file does not have are null. Empty files
    add nothing. Values may be quoted, with quotes doubled, and then hold separators and
    line ends; since only a whole file can tell these apart, one task reads each file.
    """
    found = list_files(spark, path)
    headers, everything = file_headers(spark, found, sep), len(found)
    problems = []
    for file, names in headers.items():
        missing = [c for c in required if c not in names]
        if missing:
            problems.append(f"{file}: missing {', '.join(missing)}")
    if problems:
        raise MissingColumnsError("CSV files without required columns: " + "; ".join(problems))

    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file, names in headers.items():
        groups[tuple(names)].append(file)

    out = None
    for names, files in groups.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        reader = (spark.read.format("csv").schema(schema).option("header", True)
                  .option("sep", sep).option("escape", '"').option("multiLine", True))
        if null_value is not None:
            reader = reader.option("nullValue", null_value)
        part = reader.load(path if len(files) == everything else files)
        part = part.select([F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c)
                            for c in columns])
        out = part if out is None else out.unionByName(part)
    if out is None:
        empty = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        return spark.createDataFrame([], empty)
    return out


def read_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw flight CSV files as the 29 text columns; 'NA' stays text, empty is null."""
    return read_csv_by_header(spark, path, FLIGHT_COLUMNS, REQUIRED_FLIGHT_COLUMNS)


def read_booking_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hotel booking CSV files with the 32 declared column types.

    'NA' and empty fields are null; a number that does not parse as its type is null.
    """
    text = read_csv_by_header(spark, path, BOOKING_COLUMNS, BOOKING_COLUMNS, null_value="NA")
    return text.select([F.col(c) if t == "string" else F.col(c).try_cast(t).alias(c)
                        for c, t in BOOKING_TYPES])


def read_coordinate_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Point coordinates as text id, lat and lon; a comma is an ordinary character."""
    return read_csv_by_header(spark, path, COORDINATE_COLUMNS, COORDINATE_COLUMNS, sep=sep)
