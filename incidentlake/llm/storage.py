"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from incidentlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet into the session's shared folder and reads it back.

    This cuts the lineage like a checkpoint does: a lost executor costs a
    re-read, not a new computation, and later steps see only these files.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
