"""Store documents' token ids in Huffman-coded files.

One canonical code, built from the id counts of the whole corpus, serves all
files. Codes have at most 16 bits, so a table of 2^16 entries decodes one id per
look-up. A file keeps the bit offset of every block of ids, and its blocks decode
independently.

Tasks read and write files through pyarrow's file systems in a folder that every
executor can reach. Each attempt writes files of its own, and only those of
attempts that Spark took are listed, so lost executors and repeated tasks do no
harm.
"""

from __future__ import annotations

import json
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitweave.llm.common import slices, store
from fitweave.llm.tokens import encoder
from fitweave.session import new_work_path

LONGEST_CODE = 16         # bits; also the size of the decoding table, 2^16 entries
BLOCK = 4_096             # ids of a block, which decodes on its own
FILE_TOKENS = 4_000_000   # ids of a file, about; a longer document has a file of its own
RANGE_BYTES = 32 << 20    # text of a range of doc_ids, about


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return pafs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Length of each id's code, at most ``longest`` bits, with the least total (package-merge).

    Ids without a count get no code (length 0); a single id gets one bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    n = len(order)
    # A row per level: merged weights, and which of them are leaves.
    levels, packages = [], np.empty(0)
    for _ in range(longest):
        weight = np.concatenate([leaves, packages])
        by = np.argsort(weight, kind="stable")
        levels.append(by < n)
        merged = weight[by]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * n - 2
    for is_leaf in reversed(levels):
        leaf = int(is_leaf[:take].sum())
        lengths[order[:leaf]] += 1
        take = 2 * (take - leaf)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id, each one more than the last."""
    codes, code, last = np.zeros(len(lengths), np.uint32), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for i in order[np.searchsorted(lengths[order], 1):].tolist():
        code <<= int(lengths[i]) - last
        last = int(lengths[i])
        codes[i] = code
        code += 1
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` one after another, and the bit offset of each block."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    bits = int(ends[-1]) if len(ids) else 0
    # A code touches at most two words of 32 bits; sums of disjoint bits are exact.
    words = np.zeros(bits // 32 + 2, np.uint64)
    at, shift = starts >> 5, (64 - size - (starts & 31)).astype(np.uint64)
    wide = codes[ids].astype(np.uint64) << shift
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(ids) else np.empty(0, int)
    if len(ids):
        words[at[first]] += np.add.reduceat(wide >> np.uint64(32), first)
        words[at[first] + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes()[:(bits + 7) // 8], starts[::BLOCK]


def decoding_table(lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id and code length for each value of the next LONGEST_CODE bits."""
    ids, size = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.uint8)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(codes[used].astype(np.int64) << (LONGEST_CODE - lengths[used].astype(np.int64)))]
    span = 1 << (LONGEST_CODE - lengths[used].astype(np.int64))
    ids[:span.sum()] = np.repeat(used, span)
    size[:span.sum()] = np.repeat(lengths[used], span)
    return ids, size


def decode_ids(data: bytes, offsets: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of ``data``. All blocks advance together, one token a step."""
    raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
    window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    ids, size = table
    out = np.zeros((BLOCK, len(offsets)), np.uint32)
    at = offsets.astype(np.int64).copy()
    last = n - (len(offsets) - 1) * BLOCK
    for step in range(min(BLOCK, n)):
        if step == last:
            at = at[:-1]
        bits = (window[at >> 3] >> (32 - LONGEST_CODE - (at & 7)).astype(np.uint32)) & ((1 << LONGEST_CODE) - 1)
        out[step, :len(at)] = ids[bits]
        at += size[bits]
    return out.T.ravel()[:n]


def pack_file(doc_ids: list[int], ids: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> bytes:
    """A file: the sizes of its parts as a JSON line, then the parts."""
    flat = np.concatenate(ids)
    data, offsets = encode_ids(flat, lengths, codes)
    parts = [zlib.compress(lengths.tobytes()), offsets.astype("<i8").tobytes(),
             np.array(doc_ids, "<i8").tobytes(), np.array([len(x) for x in ids], "<i8").tobytes(), data]
    return json.dumps([len(flat), *map(len, parts)]).encode() + b"\n" + b"".join(parts)


def unpack_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """doc_ids, document lengths and all ids of a file."""
    at = content.index(b"\n") + 1
    n, *sizes = json.loads(content[:at])
    ends = np.cumsum([at, *sizes])
    parts = [content[a:b] for a, b in zip(ends, ends[1:])]
    lengths = np.frombuffer(zlib.decompress(parts[0]), np.uint8)
    table = decoding_table(lengths, canonical_codes(lengths))
    ids = decode_ids(parts[4], np.frombuffer(parts[1], "<i8"), n, table)
    return np.frombuffer(parts[2], "<i8"), np.frombuffer(parts[3], "<i8"), ids


def _widen(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4")


def token_table(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id, n and ids of ``docs(doc_id, text)``, stored in ranges of ascending doc_id."""
    end = np.array([end_id], "<u4").tobytes()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def tokenise(batches):
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in slices(batch.column("text").to_pylist()):
                found = [np.frombuffer(x + end, "<u4") for x in encode(texts)]
                narrow = [x.astype("<u2" if x.max() < 65_536 else "<u4") for x in found]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array([len(x) for x in found], pa.int32()),
                     pa.array([x.tobytes() for x in narrow], pa.binary())], ["doc_id", "n", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        max(1, size // RANGE_BYTES), "doc_id")
    return store(ordered.sortWithinPartitions("doc_id").mapInArrow(
        tokenise, "doc_id long, n int, ids binary").withColumn("range", F.spark_partition_id()), "ids")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the whole corpus."""

    def tally(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            for n, raw in zip(batch.column("n").to_pylist(), batch.column("ids").to_pylist()):
                found = np.bincount(_widen(raw, n), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    found = (tokens.select("n", "ids").mapInArrow(tally, "id long, n long")
             .groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(max(found["id"].to_pylist(), default=0) + 1, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


def write_coded(docs: DataFrame, tokenizer_path: str, folder: str | None = None,
                end_id: int = 1) -> DataFrame:
    """Write the token ids of ``docs(doc_id, text)`` as coded files in ascending doc_id order.

    Each document ends with ``end_id``; a null text is an empty one, and repeated
    rows are written each. Returns the files in a table: path, first_id and
    n_tokens; in order of first_id they hold the corpus. An empty table gives none.
    """
    folder = folder or new_work_path(docs.sparkSession, "coded")
    tokens = token_table(docs, tokenizer_path, end_id)
    lengths = code_lengths(count_ids(tokens))
    codes = canonical_codes(lengths)

    def write(batches):
        system, root = file_system(folder)
        system.create_dir(root)
        doc_ids, ids, size, part = [], [], 0, None

        def flush():
            name = f"{root}/{uuid.uuid4().hex}.ids"
            with system.open_output_stream(name) as out:
                out.write(pack_file(doc_ids, ids, lengths, codes))
            return pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([doc_ids[0]], pa.int64()), pa.array([size], pa.int64())],
                ["path", "first_id", "n_tokens"])

        for batch in batches:
            for doc_id, n, raw, of in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (of != part or size + n > FILE_TOKENS or doc_id < doc_ids[-1]):
                    yield flush()
                    doc_ids, ids, size = [], [], 0
                part, size = of, size + n
                doc_ids.append(doc_id)
                ids.append(_widen(raw, n))
        if ids:
            yield flush()

    return store(tokens.select("doc_id", "n", "ids", "range").mapInArrow(
        write, "path string, first_id long, n_tokens long"), "coded-files")


def read_coded(files: DataFrame, folder: str, keep_ids: bool = False) -> DataFrame:
    """Decode the documents of ``files``: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    n = max(1, files.count())

    def read(batches):
        system, _ = file_system(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with system.open_input_stream(path) as content:
                    doc_ids, sizes, ids = unpack_file(content.read())
                ends = np.cumsum(sizes)
                parts = [ids[b - s:b] for b, s in zip(ends, sizes)]
                columns = [pa.array(doc_ids), pa.array(start + ends - sizes), pa.array(sizes),
                           pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in parts], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array([x.astype(np.int32) for x in parts], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    return placed.repartition(n, "path").mapInArrow(read, schema)
