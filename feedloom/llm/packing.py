"""Packing documents into fixed-length token sequences by multiway differencing.

Every document is tokenized, closed with an end id and cut into full windows plus a rest.
The rests of many documents are then balanced over as few windows as can hold them: each
rest starts as its own partial partition (one loaded window, all others empty); the two
partitions with the largest imbalance are merged with opposing order, heavy windows meeting
light ones, until one partition remains. If its fullest window exceeds the capacity, the
window count rises and the balancing starts again.

All of it is one narrow pass: each task packs the documents it reads, a bounded number of
windows at a time, so nothing is shuffled, no key can be hot and memory does not grow with
the input. A lost executor only repeats its own tasks, which give the same pieces again.
"""

from __future__ import annotations

import heapq
import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 1
# Windows balanced together; also what a task holds before it emits pieces.
GROUP_WINDOWS = 256
# Distinct space-separated chunks whose ids a task remembers before it starts afresh.
CACHE_CHUNKS = 600_000
# How byte-level BPE splits a text into pieces before it merges.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ChunkIds(dict):
    """Token ids (little-endian uint32 bytes) of one space-separated chunk of text.

    Byte-level BPE splits a text before it merges, and a single space between two visible
    characters always starts a new piece there. So such chunks can be encoded one by one and
    remembered. A chunk that starts or ends with white space touches a longer run of it, where
    that does not hold: its value is None and the caller encodes the whole text instead.
    """

    def __init__(self, encode, prefix: str):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, chunk: str) -> bytes | None:
        if len(self) >= CACHE_CHUNKS:
            self.clear()
        whole = bool(chunk) and not chunk[0].isspace() and not chunk[-1].isspace()
        self[chunk] = packed(self.encode(self.prefix + chunk)) if whole else None
        return self[chunk]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Token ids of whole texts under a tokenizer file, without added special tokens.

    For plain byte-level BPE files the merges run in the faster of two libraries that share
    the vocabulary; texts that hold a special token's own string, and files of any other
    kind, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.fast = byte_level_encoding(spec)
        if self.fast:
            self.first = ChunkIds(self.fast.encode_ordinary, "")
            self.later = ChunkIds(self.fast.encode_ordinary, " ")

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.fast or any(s in text for s in self.special):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        head, *tail = text.split(" ")
        chunks = [self.first[head], *map(self.later.__getitem__, tail)]
        return packed(self.fast.encode_ordinary(text)) if None in chunks else b"".join(chunks)


def byte_level_encoding(spec: dict):
    """The merges of a byte-level BPE tokenizer file as a rank table, or None for other kinds."""
    import tiktoken

    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if not plain or spec.get("normalizer") or model.get("type") != "BPE" or model.get("ignore_merges"):
        return None
    # Vocabulary entries spell bytes as visible characters: bytes without one follow from 256.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in entry): i for entry, i in model["vocab"].items() if entry not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def balance(lengths: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Window of each item, and each window's load, by multiway differencing."""
    heap, nodes = [], []
    for i, n in enumerate(lengths.tolist()):
        loads = np.zeros(windows, dtype=np.int64)
        loads[-1] = n
        nodes.append(None)
        heap.append((-n, i, loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, more = heapq.heappop(heap)
        _, b, less = heap[0]
        joined = more + less[::-1]
        order = joined.argsort(kind="stable")
        joined = joined[order]
        nodes.append((a, b, order))
        heapq.heapreplace(heap, (int(joined[0] - joined[-1]), len(nodes) - 1, joined))
    _, top, loads = heap[0]
    window = np.empty(len(lengths), dtype=np.int64)
    places = {top: np.arange(windows)}
    for node in range(top, -1, -1):  # a merged partition comes after its two parts
        place = places.pop(node)
        if nodes[node] is None:
            window[node] = place[-1]
            continue
        a, b, order = nodes[node]
        before = np.empty(windows, dtype=np.int64)
        before[order] = place
        places[a], places[b] = before, before[::-1]
    return window, loads


def fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each item; no window holds more than ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window, loads = balance(lengths, windows)
        if loads[-1] <= capacity:
            return window
        windows += 1


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_column: str = "doc_id",
         text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts in the document's ids, its length and
    checksum, the sequence that holds it and its offset there.

    A sequence's pieces are gapless from offset 0 and hold ``capacity`` ids at most. With
    ``with_ids`` the ids come along as little-endian uint32 bytes. A null or empty text gives
    the end id alone; repeated rows are packed once each; an empty table gives no rows; other
    columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    schema = pa.schema([f for f in PIECES if with_ids or f.name != "ids"])

    def packed_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_path)
        end, first = packed([END_ID]), TaskContext.get().partitionId() << 40
        full, rests, held = [], [], 0

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal full, rests, held, first
            placed = [(*p, first + i, 0) for i, p in enumerate(full)]
            first += len(full)
            if rests:
                window = fit(np.array([p[2] for p in rests]), capacity)
                offsets = np.zeros(window.max() + 1, dtype=np.int64)
                for piece, w in zip(rests, window.tolist()):
                    placed.append((*piece, first + w, int(offsets[w])))
                    offsets[w] += piece[2]
                first += len(offsets)
            full, rests, held = [], [], 0
            columns = dict(zip(("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset"),
                               zip(*placed)))
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    piece = (doc, start, len(part) // 4, zlib.crc32(part), total, part if with_ids else None)
                    (full if piece[2] == capacity else rests).append(piece)
                    held += piece[2] % capacity
                    if held >= GROUP_WINDOWS * capacity or len(full) >= 4 * GROUP_WINDOWS:
                        yield from emit()
        if full or rests:
            yield from emit()

    types = {"ids": "binary"}
    return rows.mapInArrow(packed_pieces, ", ".join(f"`{f.name}` {types.get(f.name, 'bigint')}" for f in schema))
