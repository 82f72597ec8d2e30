"""Loading exported flat files (CSV or Parquet) as a typed sales line source.

Spreadsheet exports name columns with spaces or hyphens (``Row ID``,
``Sub-Category``) and hold every cell as text. ``format_columns`` normalizes the
headers to the source names and parses each typed column strictly: a value that
does not parse becomes null, never an error and never a guess.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.export import (
    DATE_COLUMNS, DECIMAL_COLUMNS, INTEGER_COLUMNS, ingest_export, parse_decimal,
)
from starledger.sources.schema import SOURCE_FIELDS
from starledger.sources.storage import claim_folder

EXPORT_DATE_FORMAT = "dd/MM/yyyy"


def normalize_header(name: str) -> str:
    """'Row ID' -> 'Row_ID', 'Sub-Category' -> 'Sub_Category' (outer spaces dropped)."""
    return re.sub(r"[\s\-]+", "_", name.strip())


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_header(c) for c in df.columns])


def format_columns(df: DataFrame, date_format: str = EXPORT_DATE_FORMAT) -> DataFrame:
    """Text columns with normalized headers -> the 17 typed source columns.

    With the default ``dd/MM/yyyy`` the strict export rules apply; another date
    format is parsed with Spark's strict date parser.
    """
    named = normalize_headers(df)
    text = named.select(*[F.col(n).cast("string").alias(n) for n, _ in SOURCE_FIELDS])
    if date_format == EXPORT_DATE_FORMAT:
        return ingest_export(text)
    cols = []
    for name, dtype in SOURCE_FIELDS:
        c = F.col(name)
        if name in DATE_COLUMNS:
            value = F.try_to_date(c, date_format)
        elif name in INTEGER_COLUMNS:
            value = F.regexp_extract(c, r"(?U)^\s*(-?[0-9]+)(?:\.0+)?\s*$", 1)
            value = F.when(value != "", value).try_cast(INTEGER_COLUMNS[name])
        elif name in DECIMAL_COLUMNS:
            value = parse_decimal(c, DECIMAL_COLUMNS[name])
        else:
            value = c
        cols.append(value.cast(dtype).alias(name))
    return text.select(*cols)


def read_sales_file(spark: SparkSession, path: str, fmt: str = "csv",
                    date_format: str = EXPORT_DATE_FORMAT, multi_line: bool = False) -> DataFrame:
    """Read an exported sales file as a typed source table.

    CSV files need a header row; fields may be quoted with '"' and a quote inside a
    field is doubled (``"Desk, 48"" wide"``). Outer spaces inside cells are kept. Only
    with ``multi_line`` may cells hold line breaks; each file is then read by a single task. Parquet
    files are read as they are and then formatted the same way.
    """
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
               .option("multiLine", multi_line).option("inferSchema", False)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(path))
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return format_columns(raw, date_format)


def write_sales_csv(df: DataFrame, path: str, date_format: str = EXPORT_DATE_FORMAT) -> None:
    """Write source rows as a CSV export (header row, doubled quotes, dates in ``date_format``)."""
    out = df.select(*[
        F.date_format(F.col(n), date_format).alias(n) if n in DATE_COLUMNS else F.col(n).cast("string").alias(n)
        for n, _ in SOURCE_FIELDS
    ])
    claim_folder(df.sparkSession, path)
    (out.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_text_files(table: DataFrame, path: str, files: int = 8) -> None:
    """Write text columns as comma-separated files, with spaces for underscores in the header; nulls are left empty."""
    claim_folder(table.sparkSession, path)
    named = table.toDF(*[c.replace("_", " ") for c in table.columns])
    (named.repartition(files).write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def import_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """Load comma-separated files of sales lines, each with a header, as a typed source table.

    Columns are found by their names, in whatever order each file has them. Cells may hold commas,
    doubled quotes and line breaks if they are quoted; an empty cell is null. A file is read by one
    task, as a line break may be part of a cell, so very large exports should come in several files.
    """
    names = [n for n, _ in SOURCE_FIELDS]
    reader = (spark.read.option("quote", '"').option("escape", '"').option("multiLine", True).option("nullValue", "").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    cells = [f"c{i}" for i in range(len(names))]
    # Only a header has all column names in one row.
    written = F.transform(F.array(*cells), lambda c: F.regexp_replace(F.trim(c), r"[\s\-]+", "_"))
    rows = reader.schema(", ".join(f"{c} string" for c in cells)).csv(path)
    headers = rows.select(written.alias("header"), F.col("_metadata.file_path").alias("file")).where(
        F.array_sort("header") == F.array(*[F.lit(n) for n in sorted(names)])).distinct()
    files: dict[tuple[str, ...], list[str]] = {}
    for r in headers.collect():  # one row for each file
        files.setdefault(tuple(r["header"]), []).append(r["file"])
    tables = [reader.option("header", True).schema(", ".join(f"`{c}` string" for c in header)).csv(paths).select(*names)
              for header, paths in sorted(files.items())]
    text = reduce(DataFrame.union, tables) if tables else spark.createDataFrame([], ", ".join(f"{n} string" for n in names))
    return ingest_export(text.select(*[F.nullif(F.col(n), F.lit("")).alias(n) for n in names]))
