"""Merged rows in little space, for the way to a task that receives all of them.

Crime ids are hexadecimal digests and coordinates have at most six decimals. As bytes and
whole millionths, in compressed columns, the rows take well under half of what they take
in a shuffle. Values of any other form travel as they are, so every row comes back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from incidentlake.schemas import MERGED_SCHEMA

_COORDINATES = ("latitude", "longitude")
_MILLION = 1e6


def _bytes_of(digests: pa.StringArray) -> pa.BinaryArray:
    """Hexadecimal texts, none of them null, as the bytes they stand for."""
    _, offsets, data = digests.buffers()
    ends = np.frombuffer(offsets, np.int32, len(digests) + 1)
    raw = bytes.fromhex(str(memoryview(data or b"")[: ends[-1]], "ascii"))
    return pa.Array.from_buffers(pa.binary(), len(digests), [None, pa.py_buffer(ends // 2), pa.py_buffer(raw)])


def _text_of(raw: pa.BinaryArray) -> pa.StringArray:
    """The reverse of ``_bytes_of``."""
    _, offsets, data = raw.buffers()
    ends = np.frombuffer(offsets, np.int32, len(raw) + 1)
    text = memoryview(data or b"")[: ends[-1]].hex().encode("ascii")
    return pa.Array.from_buffers(pa.string(), len(raw), [None, pa.py_buffer(ends * 2), pa.py_buffer(text)])


def _millionths(values: pa.DoubleArray) -> pa.Int32Array:
    """Coordinates in whole millionths; null where that would not give back the same number."""
    numbers = values.to_numpy(zero_copy_only=False)
    with np.errstate(all="ignore"):
        whole = np.rint(numbers * _MILLION)
        # Zero is left out, because it has a sign.
        exact = (whole / _MILLION == numbers) & (numbers != 0) & (np.abs(whole) < 2**31)
    return pa.array(np.where(exact, whole, 0).astype(np.int32), mask=~exact)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block, a small Parquet file, per batch of rows."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        ids = columns["crimeId"].cast(pa.string())
        is_digest = pc.match_substring_regex(ids, r"\A(?:[0-9a-f][0-9a-f])+\z").fill_null(False)
        columns["crimeId"] = pc.replace_with_mask(ids, is_digest, pa.scalar(None, pa.string()))
        columns["id_bytes"] = _bytes_of(pc.if_else(is_digest, ids, ""))
        for name in _COORDINATES:
            whole = _millionths(columns[name])
            columns[f"{name}_millionths"] = whole
            columns[name] = pc.replace_with_mask(columns[name], whole.is_valid(), pa.scalar(None, pa.float64()))
        sink = pa.BufferOutputStream()
        pq.write_table(
            pa.table(columns),
            sink,
            compression="zstd",
            write_statistics=False,
            use_dictionary=["districtName", "crimeType", "lastOutcome"],
            column_encoding={f"{name}_millionths": "BYTE_STREAM_SPLIT" for name in _COORDINATES},
        )
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            table = pq.ParquetFile(pa.BufferReader(block.as_buffer())).read().combine_chunks()
            for rows in table.to_batches():
                columns = dict(zip(rows.schema.names, rows.columns, strict=True))
                digests = _text_of(columns["id_bytes"])
                # No bytes: the id is no digest, or missing.
                digests = pc.replace_with_mask(digests, pc.equal(digests, ""), pa.scalar(None, pa.string()))
                columns["crimeId"] = pc.coalesce(columns["crimeId"], digests)
                for name in _COORDINATES:
                    whole = columns[f"{name}_millionths"].cast(pa.float64())
                    columns[name] = pc.coalesce(columns[name], pc.divide(whole, _MILLION))
                yield pa.RecordBatch.from_arrays([columns[c] for c in MERGED_SCHEMA.names], MERGED_SCHEMA.names)


def pack(merged: DataFrame) -> DataFrame:
    """The merged rows as compressed blocks of some thousand rows: one column, ``block``."""
    return merged.mapInArrow(_compress, "block binary")


def unpack(blocks: DataFrame) -> DataFrame:
    """The merged rows of the blocks that ``pack`` made."""
    return blocks.mapInArrow(_decompress, MERGED_SCHEMA)
