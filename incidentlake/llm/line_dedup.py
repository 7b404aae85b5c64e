"""Removes lines that many documents repeat, such as boilerplate and shared passages.

Two Bloom filters, one for keys seen once and one for keys seen again, are built
over all long lines, in slots that merge independently. Only lines in the second
filter are suspects; their 128-bit digests are shuffled, counted exactly, and
keep their place in one document.

The filter has 16 bits for each long line up to 2**28 bits (32 MB), the bound of
what is sent to the executors. Beyond that more lines become suspects; the
result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLANK = " \t\n\x0b\x0c\r"
_SLOT_BITS = 1 << 20
_MOST_BITS = 1 << 28


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """Digest of each line's key: stripped, ASCII letters in lower case. None for short keys."""
    keys = []
    for line in (text or "").split("\n"):
        key = line.strip(_BLANK)
        keys.append(xxhash.xxh3_128_digest(key.encode(errors="surrogatepass").lower()) if len(key) >= min_chars else None)
    return keys


def _hash(digests: set[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def _repeated_slots(documents: DataFrame, min_chars: int, bits: int) -> bytes:
    """The second filter: bits of all keys that two or more documents may hold."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for text in batch["text"]:
                at = (_hash({k for k in line_keys(text.as_py(), min_chars) if k}) % np.uint64(bits)).astype(np.int64)
                twice[at[once[at]]] = True
                once[at] = True
        for start in range(0, bits, _SLOT_BITS):
            slot = slice(start, start + _SLOT_BITS)
            if once[slot].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start // _SLOT_BITS], pa.int32()), *(pa.array([np.flatnonzero(x[slot]).astype(np.uint32).tobytes()]) for x in (once, twice))],
                    ["slot", "once", "twice"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, one, two in zip(*(batch[c].to_pylist() for c in ("slot", "once", "twice")), strict=True):
                seen, again = (d.setdefault(slot, np.zeros(_SLOT_BITS, bool)) for d in (once, twice))
                at = np.frombuffer(one, np.uint32)
                again[at[seen[at]]] = True
                again[np.frombuffer(two, np.uint32)] = True
                seen[at] = True
        for slot, again in twice.items():
            yield pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([np.packbits(again).tobytes()])], ["slot", "bits"])

    slots = (
        documents.mapInArrow(collect, "slot int, once binary, twice binary").repartition("slot").mapInArrow(merge, "slot int, bits binary")
    )
    out = np.zeros(max(bits, _SLOT_BITS) // 8, np.uint8)
    for row in slots.toLocalIterator():
        out[row.slot * _SLOT_BITS // 8 :][: _SLOT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out.tobytes()


def drop_repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Drops each line that ``min_documents`` documents share from all but the one with the largest id.

    A line's key is the line without white space at its ends and with ASCII
    letters in lower case; only keys of at least ``min_chars`` characters count.
    Returns the input columns with ``text_col`` rewritten, and ``n_lines`` and
    ``n_dropped``, which replace columns of these names. NULL and empty texts
    are one empty line. Rows that share an id are one document; rows with a NULL
    id are neither counted nor changed.
    """
    spark = documents.sparkSession
    numbered = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long_lines = numbered.agg(F.sum(F.regexp_count("text", F.lit(rf"[^\n]{{{min_chars},}}")))).first()[0] or 0
    bits = min(_MOST_BITS, 1 << max(10, int(16 * long_lines).bit_length()))
    repeated = spark.sparkContext.broadcast(_repeated_slots(numbered.select("text"), min_chars, bits))

    @F.arrow_udf("array<binary>")
    def suspects(texts: pa.Array) -> pa.Array:
        marked = np.frombuffer(repeated.value, np.uint8)
        out = []
        for text in texts:
            keys = list({k for k in line_keys(text.as_py(), min_chars) if k})
            at = (_hash(keys) % np.uint64(bits)).astype(np.int64)
            hit = marked[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1
            out.append([k for k, h in zip(keys, hit, strict=True) if h])
        return pa.array(out, pa.list_(pa.binary()))

    lines = numbered.select("id", F.explode(suspects("text")).alias("key")).distinct()
    shared = lines.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where(F.col("n") >= min_documents)
    dropped = lines.join(shared, "key").where("id <> last").groupBy("id").agg(F.collect_list("key").alias("keys"))

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def without(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for text, drop in zip(texts, keys, strict=True):
            text, drop = text.as_py(), set(drop.as_py() or ())
            all_lines = (text or "").split("\n")
            kept = all_lines
            if drop:
                kept = [line for line, key in zip(all_lines, line_keys(text, min_chars), strict=True) if key not in drop]
                text = "\n".join(kept)
            rows.append({"text": text, "n_lines": len(all_lines), "n_dropped": len(all_lines) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    joined = documents.select(F.struct(*names).alias("row"), F.col(id_col).alias("id")).join(dropped, "id", "left")
    done = joined.select("row", without(F.col("row").getField(text_col), "keys").alias("new"))
    return done.select(
        *(F.col("new.text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in names), "new.n_lines", "new.n_dropped"
    )
