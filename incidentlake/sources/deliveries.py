"""The delivery tables: archives, their members and the rows of each CSV member.

A delivery store holds four Parquet tables side by side:

* ``archives``: one row per delivered archive (id, name, arrival time, size);
* ``archive_members``: one row per file inside an archive, with its path,
  declared size and the header line of CSV files;
* ``street_records``: one row per data line of a street CSV member, every
  field kept as its text;
* ``outcome_records``: the same for outcomes CSV members.

In a store that grows by unpacking archives, the member and record tables have one folder
per archive, and ``only_files`` reads the folders it needs.

Reads declare their schemas, so a file that drifts from the layout fails
loudly instead of changing types silently, and Catalyst prunes the columns
each job does not use right at the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlake.schemas import (
    ARCHIVES_SCHEMA,
    MEMBERS_SCHEMA,
    OUTCOME_RECORDS_SCHEMA,
    STREET_RECORDS_SCHEMA,
)
from incidentlake.sinks.files import list_dir

TABLE_SCHEMAS = {
    "archives": ARCHIVES_SCHEMA,
    "archive_members": MEMBERS_SCHEMA,
    "street_records": STREET_RECORDS_SCHEMA,
    "outcome_records": OUTCOME_RECORDS_SCHEMA,
}


@dataclass(frozen=True)
class Deliveries:
    """The four delivery tables as DataFrames."""

    archives: DataFrame
    members: DataFrame
    street_records: DataFrame
    outcome_records: DataFrame
    # The record tables with the archive_id of their folders, where they are stored by archive.
    by_archive: dict[str, DataFrame | None] = field(default_factory=dict)

    def only_files(self, files: DataFrame) -> "Deliveries":
        """The same store with the rows of the given files (archive_id, member_id) only.

        Rows of other files are dropped where they are read, before any count or join of the
        caller. A store kept by archive reads only the folders of the files' archives; their
        number is that of deliveries, so their ids can pass through the driver.
        """
        records = {"street_records": self.street_records, "outcome_records": self.outcome_records}
        stored = {name: df for name, df in self.by_archive.items() if df is not None}
        if stored:
            ids = [r.archive_id for r in files.select("archive_id").distinct().collect()]
            records |= {name: df.where(F.col("archive_id").isin(ids)).drop("archive_id") for name, df in stored.items()}
        wanted = files.select("member_id")
        return replace(self, **{name: df.join(wanted, "member_id", "left_semi") for name, df in records.items()})

    def without_archives(self, archive_ids: DataFrame) -> "Deliveries":
        """The same store as if the archives in ``archive_ids`` never arrived.

        Members and rows of those archives drop out with them, through the
        member table; ``archive_ids`` has one column, ``archive_id``.
        """
        archives = self.archives.join(archive_ids, "archive_id", "left_anti")
        members = self.members.join(archive_ids, "archive_id", "left_anti")
        return replace(self, archives=archives, members=members)


def table_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """One delivery table, read with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(store_dir, name))


def _by_archive(spark: SparkSession, store_dir: str, name: str) -> DataFrame | None:
    """A record table with the archive_id of its folders; None if it is not stored by archive."""
    path = table_path(store_dir, name)
    if not any(entry.rsplit("/", 1)[-1].startswith("archive_id=") for entry in list_dir(spark, path)):
        return None
    return spark.read.schema(T.StructType([*TABLE_SCHEMAS[name].fields, T.StructField("archive_id", T.LongType())])).parquet(path)


def load_deliveries(spark: SparkSession, store_dir: str) -> Deliveries:
    """All four delivery tables of the store at ``store_dir``."""
    return Deliveries(
        archives=read_table(spark, store_dir, "archives"),
        members=read_table(spark, store_dir, "archive_members"),
        street_records=read_table(spark, store_dir, "street_records"),
        outcome_records=read_table(spark, store_dir, "outcome_records"),
        by_archive={name: _by_archive(spark, store_dir, name) for name in ("street_records", "outcome_records")},
    )
