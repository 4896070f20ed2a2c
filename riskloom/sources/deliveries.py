"""Load CSV deliveries that come without a schema and with changing columns.

A source is a folder with one folder per delivery, each holding CSV files with
a header. All deliveries are read in one scan by position; the header of each
tells which position holds which column. Types are found from all values, so
neither the order of the deliveries nor their split into files matters.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import store

WHOLE = r"\A-?[0-9]{1,18}\z"
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
REPORT = "source string, column string, type string, months int, rows bigint, missing bigint"


def _header(spark: SparkSession, folder) -> list[str]:
    """Column names of a delivery, from its first file; all its files have the same ones."""
    files = sorted(s.getPath().toString() for s in store._file_system(spark, str(folder)).listStatus(folder)
                   if s.isFile() and not s.getPath().getName().startswith(("_", ".")))
    if not files:
        return []
    io = spark.sparkContext._jvm.java.io
    lines = io.BufferedReader(io.InputStreamReader(store._file_system(spark, files[0]).open(store._path(spark, files[0])), "UTF-8"))
    try:
        text = lines.readLine() or ""
        while text.count('"') % 2 and (more := lines.readLine()) is not None:  # a name with a line break
            text += "\n" + more
    finally:
        lines.close()
    return next(csv.reader([text.removeprefix("﻿")]), [])


def _headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Column names of every delivery in a source's folder."""
    found = store._file_system(spark, folder).listStatus(store._path(spark, folder))
    return {s.getPath().getName(): _header(spark, s.getPath()) for s in found if s.isDirectory()}


def _delivered(spark: SparkSession, folder: str, headers: dict[str, list[str]]) -> DataFrame:
    """Every delivered row as its delivery and an array of texts by position; missing values are NULL."""
    width = max(map(len, headers.values()))
    columns = [f"_{i}" for i in range(width)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in columns))
            .options(header=True, enforceSchema=True, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue="", emptyValue="",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="PERMISSIVE")
            .csv(f"{folder}/*"))
    delivery = F.element_at(F.split(F.url_decode(F.col("_metadata.file_path")), "/"), -2)
    return rows.select(delivery.alias("delivery"), F.array(*(F.nullif(F.col(c), F.lit("")) for c in columns)).alias("values"))


def _type(value: Column) -> Column:
    """The narrowest type that fits all values of a group; NULLs fit every type."""
    fits = {"bigint": value.rlike(WHOLE), "double": value.rlike(DECIMAL),
            "date": value.rlike(DATE) & value.try_cast("date").isNotNull(),
            "timestamp": value.rlike(TIMESTAMP) & value.try_cast("timestamp").isNotNull()}
    found = F.lit("string")
    for name, fit in reversed(fits.items()):
        found = F.when(F.bool_and(F.when(value.isNotNull(), fit)), name).otherwise(found)
    return found


def combine_deliveries(spark: SparkSession, source: str, folder: str, target: str) -> DataFrame:
    """Write all deliveries in ``folder`` as one typed table to ``target`` and report its columns.

    Columns are matched by name; one that a delivery lacks is NULL there. A
    column is ``bigint``, ``double``, ``date`` or ``timestamp`` if all its
    values are, else ``string``; text stays as delivered, white space, quotes
    and line breaks included. Empty text counts as missing. The report has a row
    per column: ``source``, ``column``, ``type``, ``months`` (deliveries that
    have it), ``rows`` of the source and the ``missing`` ones among them.
    Deliveries without a header bring nothing; without any, no table is written
    and the report is empty.
    """
    headers = {name: columns for name, columns in _headers(spark, folder).items() if columns}
    if not headers:
        return spark.createDataFrame([], REPORT)
    names = list(dict.fromkeys(c for name in sorted(headers) for c in headers[name]))
    rows = _delivered(spark, folder, headers)
    # one row per delivery: where each column of the table stands in it
    places = F.broadcast(spark.createDataFrame([(d, [own.index(n) if n in own else -1 for n in names]) for d, own in headers.items()],
                                               "delivery string, places array<int>"))
    value = lambda i: F.when(F.col("places")[i] >= 0, F.get("values", F.col("places")[i]))
    matched = rows.join(places, "delivery").select(F.array(*(value(i) for i in range(len(names)))).alias("values"))

    found = {r["place"]: r for r in matched.select(F.posexplode("values").alias("place", "value")).groupBy("place")
             .agg(_type(F.col("value")).alias("type"), F.count("*").alias("rows"), F.count("value").alias("known")).collect()}
    report = []
    for i, name in enumerate(names):
        kind, total, known = (found[i]["type"], found[i]["rows"], found[i]["known"]) if found else ("string", 0, 0)
        report.append((source, name, kind if known else "string", sum(name in own for own in headers.values()), total, total - known))
    typed = [F.col("values")[i].try_cast(r[2]).alias(r[1]) for i, r in enumerate(report)]
    matched.select(*typed).write.mode("overwrite").parquet(target)
    return spark.createDataFrame(report, REPORT)
