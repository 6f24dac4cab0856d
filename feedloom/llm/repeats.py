"""Removing long passages that occur earlier in the corpus, byte-exact.

A run-length index over all texts at once would not fit any machine, so the corpus is first
dealt out such that equal passages always meet. Every window of ``length`` bytes is named by
the smallest hash of the k-mers inside it; neighbouring windows mostly share that name and
travel together as one fragment. Equal windows have equal names, each at the same place inside.
So a repeat needs two fragments of one name, or one that holds its naming k-mer twice, as short
periodic passages do. Only such fragments move at all.

The fragments of some names form a shard, and each shard gets a run-length index: the suffixes
are sorted, the Burrows-Wheeler transform is cut into runs, and only where a run begins is a
text position sampled, with its neighbour in suffix order and the length they share. Walking
along the text from sample to sample gives every position its neighbour and match length (the
matching statistics of the shard against itself). Windows whose matches reach ``length`` are
chained to their earliest occurrence; all others in the chain are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.near import scramble
from feedloom.workspace import shared_dir

LENGTH = 100
KMER = 24  # a multiple of 8
# Windows in a fragment at most, and fragments in a shard, about.
FRAGMENT_WINDOWS = 128
SHARD_FRAGMENTS = 20_000
# Fragments of names with more fragments than this are cut again, by a second order of the k-mers.
CROWDED = 50_000
# Fragments a task remembers before it starts afresh.
FOUND_FRAGMENTS = 500_000
# Bytes whose windows are named at once.
BLOCK_BYTES = 50_000
# No byte of a UTF-8 text; ends every fragment.
END = 0xFF
_BYTE_HASH = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def named_fragments(texts: list[bytes], length: int = LENGTH, order: int = 0) -> tuple[np.ndarray, ...]:
    """(text index, first window, windows, name, whether the naming k-mer occurs twice or more
    inside) of the fragments of all texts. Another ``order`` picks other k-mers as names."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = sizes.cumsum()
    value = _BYTE_HASH[np.frombuffer(b"".join(texts), dtype=np.uint8)]
    if len(value) < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, bool))
    step, factor = 1, 0x9E3779B97F4A7C15
    while step < 8:  # hash of 2k bytes from those of k bytes
        value = value[:-step] * np.uint64(factor) + value[step:]
        step, factor = 2 * step, factor * factor % 2**64
    eight, value = value, value[:len(value) - KMER + 8]
    for k in range(8, KMER, 8):
        value = value * np.uint64(factor) + eight[k:k + len(value)]
    kmers = value = scramble(value + np.uint64(order * 0xD1B54A32D192ED03 % 2**64))
    span, step = length - KMER + 1, 1
    while 2 * step <= span:  # smallest hash of the k-mers in each window
        value = np.minimum(value[:-step], value[step:])
        step *= 2
    value = np.minimum(value[:len(value) - (span - step)], value[span - step:])
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(value)]
    inside = np.arange(len(value)) + length <= ends[owner]
    where, owner, value = np.flatnonzero(inside), owner[inside], value[inside]
    if not len(where):
        return where, where, where, value, inside[:0]
    begins = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])])
    windows = np.diff(np.r_[begins, len(where)])
    parts = -(-windows // FRAGMENT_WINDOWS)  # long runs of one name are cut
    nth = np.arange(parts.sum()) - np.repeat(parts.cumsum() - parts, parts)
    first = np.repeat(begins, parts) + nth * FRAGMENT_WINDOWS
    windows = np.minimum(np.repeat(windows, parts) - nth * FRAGMENT_WINDOWS, FRAGMENT_WINDOWS)
    name, at = value[first], where[first]
    # The name's first place is in the first window, its last place in the last one.
    rows = np.lib.stride_tricks.sliding_window_view(kmers, span)
    leftmost = at + (rows[at] == name[:, None]).argmax(1)
    rightmost = at + windows + span - 2 - (rows[at + windows - 1] == name[:, None])[:, ::-1].argmax(1)
    return owner[first], at - (ends - sizes)[owner[first]], windows, name, leftmost < rightmost


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Row numbers and texts of a batch, about ``BLOCK_BYTES`` at a time."""
    texts = [t.encode("utf-8", "surrogatepass") for t in batch["text"].to_pylist()]
    held = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(held)) + 1):
        if len(rows):
            yield rows, [texts[i] for i in rows]


def shared_fragments(texts: list[bytes], names: list[np.ndarray], crowded: list[np.ndarray], length: int) -> tuple[np.ndarray, ...]:
    """``named_fragments`` limited to the names each text shares with something.

    A fragment with a crowded name is cut where its windows' second names change, and both names
    together name the pieces: most pieces of a common passage are then equal as a whole, and
    only those that reach into different surroundings differ.
    """
    owner, at, windows, name, twice = named_fragments(texts, length)
    name = name.view(np.int64)
    cut = np.searchsorted(owner, np.arange(len(texts) + 1))
    some, many = np.zeros(len(name), dtype=bool), np.zeros(len(name), dtype=bool)
    for k in range(len(texts)):
        mine = slice(cut[k], cut[k + 1])
        some[mine], many[mine] = np.isin(name[mine], names[k]), np.isin(name[mine], crowded[k])
    whole = tuple(x[some] for x in (owner, at, windows, name, twice))
    split = np.flatnonzero(many)
    if not len(split):
        return whole
    part, start, size, second, again = named_fragments(
        [texts[owner[i]][at[i]:at[i] + windows[i] + length - 1] for i in split], length, order=1)
    of = split[part]
    both = tuple(np.concatenate(x) for x in zip(whole, (owner[of], at[of] + start, size, name[of] ^ second.view(np.int64), again)))
    by = np.lexsort((both[1], both[0]))
    return tuple(x[by] for x in both)


def merged_spans(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(doc_id, start, stop) spans with those that touch or overlap made one."""
    out: list[tuple[int, int, int]] = []
    for doc, start, stop in sorted(spans):
        if out and out[-1][0] == doc and start <= out[-1][2]:
            out[-1] = (doc, out[-1][1], max(stop, out[-1][2]))
        else:
            out.append((doc, start, stop))
    return out


def suffix_order(text: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """All suffixes in order; each stops at its fragment's end, and equal ones follow the text."""
    n = len(text)
    place = np.arange(n)
    key, going = text.astype(np.uint64), text != END
    for k in range(1, 8):
        following = np.where(going, text[np.minimum(place + k, n - 1)], END)
        going = going & (following != END)
        key = (key << np.uint64(8)) | following
    order = np.argsort(key)
    rank = np.empty(n, dtype=np.int64)
    slots, sub, key, step = place, order, key[order], 8
    while True:
        fresh = np.r_[True, key[1:] != key[:-1]]
        starts = np.flatnonzero(fresh)
        rank[sub] = slots[starts[fresh.cumsum() - 1]]
        tied = np.repeat(np.diff(np.r_[starts, len(sub)]) > 1, np.diff(np.r_[starts, len(sub)]))
        slots, sub = slots[tied], sub[tied]
        if not len(sub):
            return order
        after = rank[np.minimum(sub + step, ends[sub])] if step < longest else sub
        key = (rank[sub] << 32) | after
        by = np.argsort(key)
        sub, key = sub[by], key[by]
        order[slots] = sub
        step *= 2


def earliest_occurrence(fragments: list[bytes], length: int = LENGTH) -> np.ndarray:
    """For every position of the joined fragments (each closed by one byte): the first position
    where the same ``length`` bytes begin, or itself."""
    text = np.frombuffer(b"".join(f + bytes([END]) for f in fragments), dtype=np.uint8)
    sizes = np.array([len(f) + 1 for f in fragments])
    ends = np.repeat(sizes.cumsum() - 1, sizes)
    longest, n = int(sizes.max()), len(text)
    order = suffix_order(text, ends, longest)
    # Run-length index: the transform, where its runs begin, and the samples kept there.
    transform = text[order - 1]
    heads = np.flatnonzero(np.r_[True, (transform[1:] != transform[:-1]) | (transform[1:] == END)])
    sample, neighbour = order[heads], order[heads - 1]
    shared = np.zeros(len(heads), dtype=np.int64)
    rows = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.full(longest, END, dtype=np.uint8)], longest)
    for i in range(0, len(heads), 20_000):
        a, b = rows[sample[i:i + 20_000]], rows[neighbour[i:i + 20_000]]
        shared[i:i + 20_000] = ((a != b) | (a == END)).argmax(1)
    shared[0] = 0  # the first suffix has no neighbour
    # Matching statistics: between samples, neighbours move along and matches get shorter.
    by = np.argsort(sample)
    sample, neighbour, shared = sample[by], neighbour[by], shared[by]
    place = np.arange(n)
    last = np.searchsorted(sample, place, side="right") - 1
    moved = place - sample[last]
    chained = shared[last] - moved >= length
    head = np.where(chained, neighbour[last] + moved, place)
    while True:
        further = head[head]
        if (further == head).all():
            break
        head = further
    first = np.full(n, n)
    np.minimum.at(first, head, place)
    return first[head]


def _index_shard(length: int):
    """Fragments of one shard to the byte spans that repeat something earlier."""

    def run(shard: pa.Table) -> pa.Table:
        doc, at, windows, name, twice = (shard[c].to_numpy() for c in ("doc_id", "at", "windows", "name", "twice"))
        content = shard["content"].to_pylist()
        spans, first, kinds = [], {}, {}
        for i in np.lexsort((at, doc)).tolist():
            if content[i] is None or content[i] in first:  # wholly repeated
                spans.append((doc[i], at[i], at[i] + windows[i] + length - 1))
            else:
                first[content[i]] = i
                kinds[name[i]] = kinds.get(name[i], 0) + 1
        # A repeat needs another fragment of the same name, or the naming k-mer twice in one.
        left = [(c, i) for c, i in first.items() if kinds[name[i]] > 1 or twice[i]]
        if left:
            earliest, base = earliest_occurrence([c for c, _ in left], length), 0
            for c, i in left:
                repeated = np.flatnonzero(earliest[base:base + windows[i]] < np.arange(base, base + windows[i]))
                base += len(c) + 1
                for run_ in np.split(repeated, np.flatnonzero(np.diff(repeated) > 1) + 1) if len(repeated) else ():
                    spans.append((doc[i], at[i] + run_[0], at[i] + run_[-1] + length))
        columns = list(zip(*merged_spans(spans))) or [[], [], []]
        return pa.table({k: pa.array(np.array(v, dtype=np.int64)) for k, v in zip(("doc_id", "start", "stop"), columns)})

    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (and kept).

    A byte goes when a string of ``length`` bytes covers it that also starts earlier: in a
    document with a smaller doc_id, or before it in the same one. Strings are judged on the
    texts as they came in and never cross documents. A null text is empty; repeated rows of a
    doc_id are not told apart, so ids must be
    unique; rows without one are left out. ``with_text`` adds the bytes that stay.
    Other columns of ``docs`` are ignored.
    """
    shared_dir(spark)
    if length < 2 * KMER:
        raise ValueError(f"length must be at least {2 * KMER}")
    # Both joins below shuffle this same projection, so Spark moves the texts once.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where(
        "doc_id IS NOT NULL")

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for rows, block in _blocks(batch):
                owner, _, _, name, twice = named_fragments(block, length)
                # A fragment that can repeat itself counts as two.
                owner, name = np.repeat(owner, 1 + twice), np.repeat(name, 1 + twice)
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows][owner]), pa.array(name.view(np.int64))], ["doc_id", "name"])

    named = texts.mapInArrow(names, "doc_id bigint, name bigint")
    again = named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = named.join(again, "name").select("doc_id", "name", (F.col("n") > CROWDED).alias("crowded")).distinct()
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.when(~F.col("crowded"), F.col("name"))).alias("names"),
                                          F.collect_list(F.when(F.col("crowded"), F.col("name"))).alias("crowded")).checkpoint()
    many = wanted.agg(F.sum(F.size("names") + F.size("crowded"))).first()[0] or 0
    shards = -(-many // SHARD_FRAGMENTS) or 1

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for rows, block in _blocks(batch):
                wanted_names, crowded_names = ([batch[c][r].values.to_numpy() for r in rows] for c in ("names", "crowded"))
                owner, *columns = shared_fragments(block, wanted_names, crowded_names, length)
                cut, out = np.searchsorted(owner, np.arange(len(block) + 1)), []
                for k in np.argsort(ids[rows], kind="stable").tolist():
                    doc, text = int(ids[rows[k]]), block[k]
                    for a, w, key, doubled in zip(*(x[cut[k]:cut[k + 1]].tolist() for x in columns)):
                        content = text[a:a + w + length - 1]
                        # Of equal fragments in one task, only those before all others move with their text.
                        digest = xxhash.xxh3_128_intdigest(content)
                        if found.get(digest, (doc, a)) >= (doc, a):
                            found[digest] = (doc, a)
                            out.append((key, doc, a, w, doubled, content))
                        elif out and out[-1][-1] is None and out[-1][1] == doc and out[-1][2] + out[-1][3] == a:
                            out[-1] = (*out[-1][:3], out[-1][3] + w, False, None)
                        else:
                            out.append((key, doc, a, w, False, None))
                if len(found) > FOUND_FRAGMENTS:
                    found.clear()
                if out:
                    columns = [pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.bool_(), pa.binary()))]
                    yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "at", "windows", "twice", "content"])

    moved = texts.join(wanted, "doc_id").mapInArrow(
        fragments, "name bigint, doc_id bigint, at bigint, windows bigint, twice boolean, content binary")
    # Fragments known to repeat need no index; they pass through any shard.
    place = F.when(F.col("content").isNull(), F.xxhash64("doc_id", "at")).otherwise(F.xxhash64("name"))
    spans = moved.groupBy(F.pmod(place, F.lit(shards)).alias("shard")).applyInArrow(
        _index_shard(length), "doc_id bigint, start bigint, stop bigint")
    removed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, cuts in zip(batch["text"].to_pylist(), batch["spans"]):
                text = text.encode("utf-8", "surrogatepass")
                change = np.zeros(len(text) + 1, dtype=np.int64)
                if cuts.is_valid:
                    np.add.at(change, cuts.values.field("start").to_numpy(), 1)
                    np.add.at(change, cuts.values.field("stop").to_numpy(), -1)
                gone = change.cumsum()[:-1] > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                rows.append((len(text), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(text) else 0,
                             hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    done = texts.join(removed, "doc_id", "left").mapInArrow(
        keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    return done if with_text else done.drop("kept")
