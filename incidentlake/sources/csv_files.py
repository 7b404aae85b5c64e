"""Reading CSV files: the generic typed converter and header-aware readers.

Spark's CSV reader binds columns by position. Delivered files put the same
columns in different orders, so files are grouped by their header line (known
from the member table) and each group is read with a schema built from its own
header, then the groups are combined by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlake.schemas import HEADER_TO_COLUMN

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def csv_to_parquet(spark: SparkSession, src: str, dest: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Convert CSV files to Parquet with column types inferred from the text.

    Inference reads the input once more before the conversion; a
    ``sampling_ratio`` below 1 infers from a sample of the rows. Returns the
    written table.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", sampling_ratio)
        .csv(src)
    )
    df.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def header_schema(header_line: str) -> T.StructType:
    """All-text schema of a CSV header, with the delivery column names where known."""
    names = header_line.split(",")
    return T.StructType([T.StructField(HEADER_TO_COLUMN.get(n, n), T.StringType()) for n in names])


def read_csv_by_header(spark: SparkSession, files: DataFrame, columns) -> DataFrame:
    """Rows of many CSV files with differing column orders, as text columns by name.

    ``files`` has ``path`` and ``header_line``; only the distinct header lines
    (a handful of export layouts) come to the driver. Columns a file lacks are
    NULL; ``source_path`` names the file of each row.
    """
    layouts = [r.header_line for r in files.select("header_line").distinct().collect() if r.header_line]
    parts = []
    for header in layouts:
        paths = [r.path for r in files.where(F.col("header_line") == header).select("path").collect()]
        df = spark.read.options(**CSV_OPTIONS).schema(header_schema(header)).csv(paths)
        df = df.withColumn("source_path", F.col("_metadata.file_path"))
        parts.append(
            df.select(
                *[(F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in columns],
                "source_path",
            )
        )
    if not parts:
        return spark.createDataFrame([], T.StructType(
            [T.StructField(c, T.StringType()) for c in columns] + [T.StructField("source_path", T.StringType())]
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
