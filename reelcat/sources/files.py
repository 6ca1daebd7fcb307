"""CSV and JSON Lines exports and the typed CSV scan.

Exports are part files in a folder (one per task), plain UTF-8 without a
byte-order mark.  The CSV writer keeps white space as it is and quotes
fields holding separators, quotes or line breaks; the reader parses
records across lines.  Types are always declared on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as CSV part files with a header; write nothing for no rows.

    Returns whether anything was written."""
    if df.isEmpty():
        return False
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of an exported CSV; a missing folder gives no rows."""
    try:
        return spark.read.schema(schema).options(multiLine="true", mode="FAILFAST", **CSV_OPTIONS).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def export_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines part files; NULL fields are written as null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed scan of exported JSON Lines."""
    return spark.read.schema(schema).json(path)
