"""Words of a corpus grouped by spelling: each word's near words, and the form it is a variant of.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such an
edit leaves the first or the second half of the longer word intact, so near words meet in a group of
words with an equal half. Groups are compared as dense tiles: words are rows of code points, padded to one
width and aligned once to the left and once to the right, and two tiles are compared cell by cell. Where
the common prefix and the common suffix together reach the longer length minus one, the words are
near. Crowded groups are cut into tiles of bounded size, and every pair of tiles is one piece of work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.joins import keyed_join
from feedloom.workspace import release_shuffles, shared_dir

SHORTEST = 5
LEAST_COUNT = 3
# One in this many (document, word) pairs loses a letter.
SLIP = 97
# Words counted in a task before the counts are passed on.
HELD_WORDS = 500_000
# Most words in a tile of a crowded group, and pairs compared at once.
TILE = 512
PAIRS_AT_ONCE = 1 << 18

# The letters of words in Latin-1: A-Z (lower-cased), a-z and U+00C0 to U+00FF. Everything else parts words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for the words of at least ``SHORTEST`` letters that occur ``LEAST_COUNT`` times or more.

    In one of ``SLIP`` pairs of document and word, chosen by checksum, the word lacks a letter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                if not text:
                    continue
                start = crc32(f"{doc_id}:".encode())
                runs = Counter(text.encode("latin-1", "replace").translate(_LETTERS).split())
                for run, n in runs.items():
                    if len(run) < SHORTEST:
                        continue
                    h = crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                    if h % SLIP == 0:
                        at = h % len(run)
                        run = run[:at] + run[at + 1:]
                    held[run] += n
                if len(held) >= HELD_WORDS:
                    yield _counts(held)
                    held.clear()
        yield _counts(held)

    parts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("string"), "text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= LEAST_COUNT) & (F.char_length("word") >= SHORTEST))


def _counts(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])


def halves(words: DataFrame) -> DataFrame:
    """Every word with the halves it may share with a near word: (half, word, n).

    ``half`` names the length of the longer word, the side, and the letters that both must share. A word is
    listed as the longer (or equal) word and, with one letter more, as the shorter one.
    """
    size = F.char_length("word")
    longer = F.explode(F.array(size, size + 1)).alias("longer")
    first = F.floor(F.col("longer") / 2).cast("int")
    sides = F.explode(F.array(
        F.concat_ws(" ", "longer", F.lit("<"), F.col("word").substr(F.lit(1), first)),
        F.concat_ws(" ", "longer", F.lit(">"), F.expr("right(word, longer - floor(longer / 2))")))).alias("half")
    return words.select("word", "n", longer).select(sides, "word", "n")


def tiles(members: DataFrame) -> DataFrame:
    """Members with the pairs of tiles they take part in: (half, low, high, word, n, tile).

    A group within ``TILE`` words is one tile. A larger one is cut by the words' hash; its words go to
    every pair of tiles that includes theirs.
    """
    sizes = members.groupBy("half").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    cut = keyed_join(members, sizes, "half").withColumn("cuts", F.ceil(F.col("size") / TILE).cast("int"))
    own = cut.withColumn("tile", F.pmod(F.xxhash64("word"), F.col("cuts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("other")
    return own.select("half", "word", "n", "tile", other).select(
        "half", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "word", "n", "tile")


def _grid(words: list[bytes], width: int, right: bool) -> np.ndarray:
    """Words as rows of code points, padded with zeros at the end or, for ``right``, at the start."""
    padded = b"".join(w.rjust(width, b"\0") if right else w.ljust(width, b"\0") for w in words)
    return np.frombuffer(padded, np.uint8).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows."""
    differs = a != b
    return np.where(differs.any(axis=-1), differs.argmax(axis=-1), a.shape[-1])


def near_pairs(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which of the pairs (i, j) of different words, the longer one of the given length, are near."""
    prefix = _common(left[i], left[j])
    suffix = _common(right[i][:, ::-1], right[j][:, ::-1])
    # Padding agrees with padding: a common part is never longer than the shorter word.
    least = np.minimum(sizes[i], sizes[j])
    together = np.minimum(prefix, least) + np.minimum(suffix, least)
    return (np.maximum(sizes[i], sizes[j]) == longer) & (together >= longer - 1)


def _compare(table: pa.Table) -> pa.RecordBatch | None:
    """Near words of all complete pieces in ``table``, which is sorted by piece."""
    words = [w.encode("latin-1") for w in table.column("word").to_pylist()]
    n, tile = table.column("n").to_numpy(), table.column("tile").to_numpy()
    low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
    half = table.column("half").to_pylist()
    starts = [r for r in range(len(half)) if r == 0 or half[r] != half[r - 1] or low[r] != low[r - 1] or high[r] != high[r - 1]]
    ends = np.repeat([*starts[1:], len(half)], np.diff([*starts, len(half)]))
    longer = np.array([int(h.partition(" ")[0]) for h in half])
    by_suffix = np.array([h.split(" ", 2)[1] == ">" for h in half])
    width = max(map(len, words))
    left, right = _grid(words, width, False), _grid(words, width, True)
    sizes = np.array([len(w) for w in words])
    order = np.array(sorted(range(len(words)), key=lambda r: (-n[r], words[r])))
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    def judge(i, j):
        # Tiles of one piece are compared with each other only, unless the piece is a tile with itself.
        use = (low[i] == high[i]) | (tile[i] != tile[j])
        i, j = i[use], j[use]
        hit = near_pairs(left, right, sizes, i, j, longer[i])
        # Pairs that share the first half too are found there.
        seen = by_suffix[i[hit]] & (_common(left[i[hit]], left[j[hit]]) >= longer[i[hit]] // 2)
        i, j = i[hit][~seen], j[hit][~seen]
        for a, b in ((i, j), (j, i)):
            np.add.at(near, a, 1)
            np.minimum.at(best, a, place[b])

    rows = np.arange(len(words))
    todo, step = rows[rows + 1 < ends], 1
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    while len(todo):
        waiting.append((todo, todo + step))
        held += len(todo)
        step += 1
        todo = todo[todo + step < ends[todo]]
        if held >= PAIRS_AT_ONCE or not len(todo):
            judge(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]))
            waiting, held = [], 0
    found = np.flatnonzero(near)
    if not len(found):
        return None
    other = order[best[found]]
    names = table.column("word")
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(found)).combine_chunks(), pa.array(near[found]), names.take(pa.array(other)).combine_chunks(), pa.array(n[other])],
        ["word", "near", "other", "other_n"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare pieces as they come in; the last piece of a batch waits for the rest of it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows < 4 * TILE:
            continue
        last = tuple(held.column(c)[-1].as_py() for c in ("half", "low", "high"))
        cut = held.num_rows
        while cut and tuple(held.column(c)[cut - 1].as_py() for c in ("half", "low", "high")) == last:
            cut -= 1
        if cut:
            out = _compare(held.slice(0, cut))
            held = held.slice(cut)
            if out is not None:
                yield out
    if held is not None and held.num_rows:
        out = _compare(held)
        if out is not None:
            yield out


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for each word with near words: how many, and the most frequent one
    (of equally frequent ones the smallest in code-point order)."""
    piece = ["half", "low", "high"]
    pieces = tiles(halves(words)).repartition(*piece).sortWithinPartitions(*piece)
    found = pieces.mapInArrow(_near_words, "word string, near long, other string, other_n long")
    return found.groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"),
    ).select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))


def roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word on the way from form to form.

    Every round doubles the distance that a word looks ahead. Forms are at least twice as frequent
    as their variants, so ways are short and the rounds few.
    """
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = keyed_join(now, ahead, "root", "left")
        moved = step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now
        release_shuffles(spark)


def spelling_variants(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the corpus.

    ``form`` is the most frequent near word if it is at least twice as frequent, else null; ``root`` is
    where the forms lead, the word itself if it has none. Documents need doc_id and text; a null or
    empty text has no words, repeated rows count each time, and other columns are ignored. Without
    documents there are no words.
    """
    shared_dir(spark)
    words = word_counts(docs).checkpoint()
    judged = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        *[F.when(F.col("form_n") >= 2 * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")]).checkpoint()
    ends = roots(spark, judged.where("form IS NOT NULL"))
    return judged.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
