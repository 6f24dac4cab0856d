import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from feedloom.plans import current
from feedloom.sources import buckets, snapshots
from feedloom.streaming import jobs
from helpers import assert_same, duckdb_rows, rows_of

BRANDS = ("VELA", "ORBA", "TIKO", "PRAM", "ZUNO")


def stage(src_folder, dst, chunks=3):
    """Split each feed into files by arrival order, as a delivery folder would fill up."""
    os.makedirs(dst, exist_ok=True)
    files = []
    for b in BRANDS:
        t = pq.read_table(os.path.join(src_folder, f"places_{b.lower()}.parquet"))
        t = t.take(pc.sort_indices(t, sort_keys=[("deliveredAt", "ascending")]))
        n = t.num_rows
        for i in range(chunks):
            part = t.slice(i * n // chunks, (i + 1) * n // chunks - i * n // chunks)
            files.append((i, os.path.join(dst, f"places_{b.lower()}-{i:03d}.parquet"), part))
    return files


def write_upto(files, last_chunk):
    for i, path, part in files:
        if i <= last_chunk and not os.path.exists(path):
            pq.write_table(part, path)


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def feed_dir(scratch, sf001):
    files = stage(sf001, os.path.join(scratch, "in"))
    return os.path.join(scratch, "in"), files


def test_current_places_survive_restart_and_replay(spark, sf001, scratch, feed_dir):
    src, files = feed_dir
    store, cp = os.path.join(scratch, "cur"), os.path.join(scratch, "cp")
    write_upto(files, 0)
    jobs.run_current_places(spark, src, store, cp, max_files_per_trigger=1)
    write_upto(files, 2)
    jobs.run_current_places(spark, src, store, cp, max_files_per_trigger=1)
    drop_last_commit(cp)  # as if the job stopped after writing but before committing
    jobs.run_current_places(spark, src, store, cp, max_files_per_trigger=1)
    got = buckets.read_table(spark, store)
    assert_same(got, sf001, current.CURRENT_PLACES_SQL)


def test_hourly_counts_equal_batch_counts(spark, sf001, scratch, feed_dir):
    src, files = feed_dir
    store, cp = os.path.join(scratch, "cnt"), os.path.join(scratch, "cp")
    write_upto(files, 1)
    jobs.run_delivery_counts(spark, src, store, cp, max_files_per_trigger=1)
    write_upto(files, 2)
    drop_last_commit(cp)
    jobs.run_delivery_counts(spark, src, store, cp, max_files_per_trigger=1)
    got = snapshots.read_latest(spark, store).select("brand", "window_start", "window_end", "rows")
    want = duckdb_rows(sf001, f"""SELECT brand, time_bucket(INTERVAL 1 HOUR, extractedAt) AS s,
        time_bucket(INTERVAL 1 HOUR, extractedAt) + INTERVAL 1 HOUR AS e, count(*) FROM ({current.FEEDS_SQL})
        GROUP BY ALL""")
    assert rows_of(got) == want


def late_feed(spark, path, days):
    """Made-up deliveries of one place, the given days after their extraction."""
    import datetime as dt

    rows = [(1, dt.datetime(2026, 3, 1) + dt.timedelta(days=i - d), dt.datetime(2026, 3, 1) + dt.timedelta(days=i))
            for i, d in enumerate(days)]
    spark.createDataFrame(rows, "placeId long, extractedAt timestamp, deliveredAt timestamp") \
        .repartitionByRange(len(rows), "deliveredAt").write.parquet(path)


@pytest.mark.parametrize("files", [None, 1])
def test_rows_count_up_to_ten_days_late(spark, scratch, files):
    src = os.path.join(scratch, "in")
    for b in BRANDS:
        late_feed(spark, os.path.join(src, f"places_{b.lower()}.parquet"), [0, 9, 11, 10, 0, 9, 11])
    store = os.path.join(scratch, "cnt")
    jobs.run_delivery_counts(spark, src, store, os.path.join(scratch, "cp"), max_files_per_trigger=files)
    got = snapshots.read_latest(spark, store).groupBy("brand").agg({"rows": "sum"}).collect()
    assert sorted(tuple(r) for r in got) == sorted((b, 5) for b in BRANDS)


def test_late_rows_quarantined_once(spark, sf001, scratch, feed_dir):
    src, files = feed_dir
    q, store, cp = os.path.join(scratch, "q"), os.path.join(scratch, "cur"), os.path.join(scratch, "cp")
    write_upto(files, 1)
    jobs.run_late_quarantine(spark, src, q, store, cp, max_files_per_trigger=1)
    write_upto(files, 2)
    drop_last_commit(cp)
    jobs.run_late_quarantine(spark, src, q, store, cp, max_files_per_trigger=1)
    got = jobs.read_batches(spark, q, jobs.LATE_COLUMNS)
    want = duckdb_rows(sf001, f"""SELECT brand, placeId, extractedAt, deliveredAt,
        (epoch_us(deliveredAt) - epoch_us(extractedAt)) / 1e6 FROM ({current.FEEDS_SQL})
        WHERE epoch_us(deliveredAt) - epoch_us(extractedAt) > 172800000000""")
    assert rows_of(got) == want


def test_streamed_tokens_are_stored_compressed(spark, scratch, sf001):
    from feedloom.sources.feeds import union_feeds

    rows, out = union_feeds(spark, sf001).limit(20), os.path.join(scratch, "published")
    keys = spark.read.parquet(os.path.join(sf001, "place_keys.parquet"))
    jobs.publish_batch(spark, keys, os.path.join(scratch, "keys"), out, os.path.join(scratch, "held"), rows, "first")
    files = [f for _, _, names in os.walk(out) for f in names if f.endswith(".parquet")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_second_stream_adds_to_the_same_store(spark, sf001, scratch, feed_dir):
    src, files = feed_dir
    write_upto(files, 2)
    store, keys, out, q = (os.path.join(scratch, x) for x in ("cur", "keys", "out", "q"))
    initial = spark.read.parquet(os.path.join(sf001, "place_keys.parquet"))
    for n in (1, 2):
        jobs.run_current_places(spark, src, store, os.path.join(scratch, f"cp{n}"))
        jobs.run_publish(spark, src, initial, keys, out, q, os.path.join(scratch, f"pub{n}"))
        total = duckdb_rows(sf001, f"SELECT count(*) FROM ({current.FEEDS_SQL})")[0][0]
        assert buckets.read_table(spark, store).agg({"deliveries": "sum"}).first()[0] == n * total
        rows = jobs.read_batches(spark, out, jobs.PUBLISHED_COLUMNS).count()
        first = rows if n == 1 else first
        assert rows == n * first
