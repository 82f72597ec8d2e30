"""The sales line source schema and its validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 17 columns every sales line source must offer, with their types.
SOURCE_FIELDS = (
    ("Row_ID", T.LongType()),
    ("Order_Date", T.DateType()),
    ("Ship_Date", T.DateType()),
    ("Ship_Mode", T.StringType()),
    ("Customer_Name", T.StringType()),
    ("Segment", T.StringType()),
    ("Country", T.StringType()),
    ("City", T.StringType()),
    ("State", T.StringType()),
    ("Region", T.StringType()),
    ("Category", T.StringType()),
    ("Sub_Category", T.StringType()),
    ("Product_Name", T.StringType()),
    ("Sales", T.DecimalType(18, 4)),
    ("Quantity", T.IntegerType()),
    ("Discount", T.DecimalType(9, 6)),
    ("Profit", T.DecimalType(18, 4)),
)
SOURCE_COLUMNS = tuple(name for name, _ in SOURCE_FIELDS)
SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_FIELDS])

# Change-feed columns in front of the line image.
CHANGE_FIELDS = (
    ("change_id", T.LongType()),
    ("Row_ID", T.LongType()),
    ("change_op", T.StringType()),
    ("changed_at", T.TimestampType()),
)


class SchemaError(ValueError):
    """Raised when a source lacks a required column or offers it with another type."""


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per expected and per extra column: expected type, found type and status.

    Status is 'ok', 'type_mismatch', 'missing' or 'extra'. Names match exactly. The
    report is built from the DataFrame's schema (metadata only, no data is read).
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    expected = dict(SOURCE_FIELDS)
    rows = []
    for name, dtype in SOURCE_FIELDS:
        got = found.get(name)
        if got is None:
            status = "missing"
        elif got == dtype:
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((name, dtype.simpleString(), got.simpleString() if got else None, status))
    for f in df.schema.fields:
        if f.name not in expected:
            rows.append((f.name, None, f.dataType.simpleString(), "extra"))
    schema = "Column_Name string, Expected_Type string, Found_Type string, Status string"
    return spark.createDataFrame(rows, schema)


def require_source_schema(df: DataFrame) -> DataFrame:
    """Check the 17 source columns exist with the expected types; raise ``SchemaError`` if not.

    Returns the 17 columns in source order; extra columns are ignored.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in SOURCE_FIELDS:
        got = found.get(name)
        if got is None:
            problems.append(f"{name}: missing")
        elif got != dtype:
            problems.append(f"{name}: expected {dtype.simpleString()}, found {got.simpleString()}")
    if problems:
        raise SchemaError("sales line source is not usable: " + "; ".join(problems))
    return df.select(*SOURCE_COLUMNS)


def source_columns(df: DataFrame) -> DataFrame:
    """The 17 source columns in source order (drops load metadata such as Loaded_At)."""
    return df.select(*[F.col(c) for c in SOURCE_COLUMNS])
