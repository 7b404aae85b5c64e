"""Unpacking delivered ZIP archives of any size into the delivery tables.

Archives are listed first, by path, time and length alone. A task then opens an archive
as a seekable file and reads its table of contents, and every member becomes a row of its
own. The members are dealt to all tasks, and each one is decompressed and parsed as a
stream: neither an archive nor a member has to fit in memory, and one large archive is read
by many tasks. Nothing is extracted to disk.

CSV members are those whose name ends in '.csv', in any letter case. Their fields are bound
by header name, so any column order works. A member that is not UTF-8 is read as Latin-1,
which loses no byte.
"""

from __future__ import annotations

import codecs
import csv
import datetime
import hashlib
import io
import sys
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlake.schemas import (
    HEADER_TO_COLUMN,
    MEMBERS_SCHEMA,
    MIN_ARCHIVE_BYTES,
    OUTCOME_RECORD_COLUMNS,
    STREET_RECORD_COLUMNS,
)
from incidentlake.sinks.files import exists, remove_tree
from incidentlake.sources.deliveries import Deliveries, load_deliveries, read_table, table_path

LINE_COLUMNS = tuple(HEADER_TO_COLUMN.values())
_BATCH_ROWS = 10_000
_BATCH_CHARS = 1 << 24
_CHUNK = 1 << 20

# Id of an archive file as delivered: a new delivery may be saved under the name of an earlier one.
_ARCHIVE_ID = (
    "shiftrightunsigned(cast(conv(substr(sha2(concat_ws('|', path, unix_micros(modificationTime), length), 256), 1, 16), 16, -10) as bigint), 1)"
)


def stable_id(text: str) -> int:
    """A positive 63-bit id from text, the same on every run and machine."""
    return int.from_bytes(hashlib.sha256(text.encode("utf-8")).digest()[:8], "big") >> 1


def open_file(path: str):
    """A seekable file at a path as Spark names it, on a shared disk or an object store."""
    if "://" not in path or path.startswith("file:"):
        return open("/" + path.removeprefix("file:").lstrip("/"), "rb")
    system, inner = fs.FileSystem.from_uri(quote(path, safe=":/%"))
    return system.open_input_file(inner)


def _is_csv(member_path: str) -> bool:
    return member_path.lower().endswith(".csv")


def _encoding(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> str:
    decoder = codecs.getincrementaldecoder("utf-8")()
    with archive.open(info) as member:
        try:
            while chunk := member.read(_CHUNK):
                decoder.decode(chunk)
            decoder.decode(b"", final=True)
        except UnicodeDecodeError:
            return "latin-1"
    return "utf-8-sig"


def _header_line(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> str:
    with archive.open(info) as member:
        line = member.readline().rstrip(b"\r\n")
    try:
        return line.decode("utf-8-sig")
    except UnicodeDecodeError:
        return line.decode("latin-1")


def list_archives(spark: SparkSession, archive_glob: str) -> DataFrame:
    """The archives matching a glob: archive_id, path, received_at, size_bytes. No content is read."""
    return (
        spark.read.format("binaryFile")
        .load(archive_glob)
        .select("path", "modificationTime", "length")
        .select(F.expr(_ARCHIVE_ID).alias("archive_id"), "path", F.col("modificationTime").alias("received_at"), F.col("length").alias("size_bytes"))
    )


def _spread(df: DataFrame, key: str) -> DataFrame:
    # A stated number keeps Spark from merging the few small rows that stand for much work.
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def list_members(archives: DataFrame) -> DataFrame:
    """Every file in the archives of ``list_archives``: the columns of the member table, and the archive's path.

    Folders are no files. A file below the smallest size of a real delivery that is no ZIP
    is a broken download and has no members; any larger one stops the job.
    """

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                with open_file(row["path"]) as file:
                    if row["size_bytes"] < MIN_ARCHIVE_BYTES and not zipfile.is_zipfile(file):
                        continue
                    with zipfile.ZipFile(file) as archive:
                        for info in archive.infolist():
                            if not info.is_dir():
                                header = _header_line(archive, info) if _is_csv(info.filename) else None
                                found.append((stable_id(f"{row['archive_id']}!{info.filename}"), row["archive_id"], info.filename,
                                              info.file_size, header, datetime.datetime(*info.date_time), row["path"]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _MEMBER_TYPES, strict=True)], names)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MEMBERS_SCHEMA) + ", path string"
    names = [*MEMBERS_SCHEMA.names, "path"]
    return _spread(archives.select("archive_id", "path", "size_bytes"), "archive_id").mapInArrow(contents, schema)


_MEMBER_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.timestamp("us", tz="UTC"), pa.string()]


def _lines(archive: zipfile.ZipFile, member_path: str) -> Iterator[list[str | None]]:
    """The data lines of a CSV member as fields in the order of LINE_COLUMNS; empty ones are None."""
    info = archive.getinfo(member_path)
    with archive.open(info) as member, io.TextIOWrapper(member, _encoding(archive, info), newline="") as text:
        reader = csv.reader(text)
        header = next(reader, [])
        at = {HEADER_TO_COLUMN[h]: i for i, h in enumerate(header) if h in HEADER_TO_COLUMN}
        places = [at.get(c, sys.maxsize) for c in LINE_COLUMNS]
        for fields in reader:
            if fields:
                yield [fields[i] or None if i < len(fields) else None for i in places]


def read_members(members: DataFrame) -> DataFrame:
    """The data lines of all CSV members: path (of the archive), archive_id, member_id, member_path and the CSV columns as text."""
    keys = {"path": pa.string(), "archive_id": pa.int64(), "member_id": pa.int64(), "member_path": pa.string()}
    names = [*keys, *LINE_COLUMNS]

    def batch_of(row: dict, lines: list) -> pa.RecordBatch:
        same = [pa.array([row[c]] * len(lines), t) for c, t in keys.items()]
        return pa.RecordBatch.from_arrays(same + [pa.array(c, pa.string()) for c in zip(*lines, strict=True)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file, zipfile.ZipFile(file) as archive:
                    held: list = []
                    chars = 0
                    for line in _lines(archive, row["member_path"]):
                        held.append(line)
                        chars += sum(map(len, filter(None, line)))
                        if len(held) == _BATCH_ROWS or chars > _BATCH_CHARS:
                            yield batch_of(row, held)
                            held, chars = [], 0
                    if held:
                        yield batch_of(row, held)

    schema = "path string, archive_id bigint, member_id bigint, member_path string, " + ", ".join(f"{c} string" for c in LINE_COLUMNS)
    csv_members = members.where(F.lower("member_path").endswith(".csv")).select(*keys)
    return _spread(csv_members, "member_id").mapInArrow(parse, schema)


def expand_archives(spark: SparkSession, archive_glob: str) -> DataFrame:
    """The data lines of every CSV file in the ZIP archives matching ``archive_glob``.

    One row per line, repeats included: ``archive`` (the file's path), ``member_path`` and
    the fields by header name, character for character. An empty field and a column that a
    file lacks are NULL. Nothing is validated; files without data lines give no rows.
    """
    lines = read_members(list_members(list_archives(spark, archive_glob)))
    return lines.select(F.col("path").alias("archive"), "member_path", *LINE_COLUMNS)


def unpack_archives(spark: SparkSession, archive_glob: str, store_dir: str) -> Deliveries:
    """Add the ZIP archives matching ``archive_glob`` to the delivery store at ``store_dir``.

    The store is created by the first call. Archives that it already holds are
    not opened; one with a new modification time or length is a new delivery, even
    under an old name. Members and rows are stored in one folder per archive, so later jobs
    read only the archives they need, and a call that was stopped halfway can be
    repeated: it replaces the folders that it left. The ``archives`` table comes
    last, so whoever sees an archive also sees its members and rows. Returns the stored tables.
    """
    archives = list_archives(spark, archive_glob)
    known = exists(spark, table_path(store_dir, "archives"))
    if known:
        archives = archives.join(read_table(spark, store_dir, "archives").select("archive_id"), "archive_id", "left_anti")
    listed = f"{store_dir.rstrip('/')}/_unpacked-{uuid.uuid4().hex[:12]}"
    archives.write.parquet(f"{listed}/archives")
    archives = spark.read.parquet(f"{listed}/archives")
    list_members(archives).write.parquet(f"{listed}/members")
    members = spark.read.parquet(f"{listed}/members")
    read_members(members).write.parquet(f"{listed}/lines")
    lines = spark.read.parquet(f"{listed}/lines")

    is_outcomes = F.substring_index("member_path", "/", -1).contains("outcomes")
    for table, rows in (
        ("street_records", lines.where(~is_outcomes).select("archive_id", "member_id", *STREET_RECORD_COLUMNS)),
        ("outcome_records", lines.where(is_outcomes).select("archive_id", "member_id", *OUTCOME_RECORD_COLUMNS)),
        ("archive_members", members.select(*MEMBERS_SCHEMA.names)),
    ):
        replaced = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        replaced.partitionBy("archive_id").parquet(table_path(store_dir, table))
    name = F.substring_index("path", "/", -1).alias("archive_name")
    if not known or not archives.isEmpty():
        archives.select("archive_id", name, "received_at", "size_bytes").write.mode("append").parquet(table_path(store_dir, "archives"))
    remove_tree(spark, listed)
    return load_deliveries(spark, store_dir)
