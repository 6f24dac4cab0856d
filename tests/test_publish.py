import datetime as dt
import os

from pyspark.sql import functions as F
from feedloom.plans import places, shoppers, storage
from feedloom.sources import files
from helpers import assert_same, duckdb_rows, rows_of

USABLE_SQL = """SELECT placeId FROM place_keys WHERE placeId IS NOT NULL
    AND regexp_full_match(encryption_key, '[A-Za-z0-9_-]{43}=')
    GROUP BY placeId HAVING count(DISTINCT encryption_key) = 1"""


def test_shopper_emails_round_trip(spark, odd):
    back = shoppers.reveal_shopper_emails(spark, odd)
    want = duckdb_rows(odd, f"""SELECT ID, EMAIL, customer_pseudo_id FROM shoppers WHERE ID IN (
        SELECT ID FROM shopper_keys WHERE ID IS NOT NULL AND regexp_full_match(encryption_key, '[A-Za-z0-9_-]{{43}}=')
        GROUP BY ID HAVING count(DISTINCT encryption_key) = 1)""")
    assert rows_of(back) == want
    prot = shoppers.protect_shopper_emails(spark, odd)
    lens = prot.where("EMAIL IS NOT NULL").select(F.length("EMAIL").alias("n")).collect()
    assert all(r.n % 4 == 0 and r.n >= 100 for r in lens)


def test_email_duplicates_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_same(shoppers.shopper_email_duplicates(spark, folder), folder, shoppers.SHOPPER_EMAIL_DUPLICATES_SQL)


def test_catalog_write_replaces_everything(spark, sf001, scratch):
    out = os.path.join(scratch, "cat")
    storage.write_catalog(places.places_catalog(spark, sf001), out)
    counts = storage.write_catalog(places.places_catalog(spark, sf001).where("brand IN ('VELA', 'ZUNO')"), out)
    assert {r.brand for r in counts.collect()} == {"VELA", "ZUNO"}
    assert sorted(d for d in os.listdir(out) if d.startswith("brand=")) == ["brand=VELA", "brand=ZUNO"]


def test_published_files_are_compressed_with_zstd(spark, scratch):
    files.write_partitioned(spark.createDataFrame([("VELA", 1)], "brand string, placeId long"), os.path.join(scratch, "out"))
    written = [n for _, _, names in os.walk(scratch) for n in names if n.endswith(".parquet")]
    assert written and all(n.endswith(".zstd.parquet") for n in written)


def test_partition_filter_reads_only_its_folders(spark, sf001, scratch):
    out = os.path.join(scratch, "cat")
    storage.write_catalog(places.places_catalog(spark, sf001), out)
    df = storage.read_published_partitions(spark, out, ["ORBA"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(brand" in plan and "ORBA" in plan
    assert {r.brand for r in df.select("brand").distinct().collect()} == {"ORBA"}
    assert df.columns[-1] == "brand"


def test_key_csv_round_trip_is_exact(spark, odd):
    back = storage.write_place_keys_csv(spark, odd)
    assert rows_of(back) == duckdb_rows(odd, "SELECT placeId, encryption_key FROM place_keys")


def test_catalog_table_replaces_schema(spark, sf001):
    df = storage.catalog_table_roundtrip(spark, sf001)
    assert df.columns == ["brand", "placeId", "postal_code", "province"]
    assert df.count() == places.places_catalog(spark, sf001).count()


def test_published_rows_stay_in_their_buckets_when_keys_are_joined(spark, scratch):
    out = os.path.join(scratch, "it's out")
    rows = spark.range(1000).selectExpr("concat('B', id % 3) AS brand", "id % 100 AS placeId", "id AS n")
    for _ in range(2):
        files.write_partitioned(rows, out, bucket_by="placeId")
    keys = spark.range(100).selectExpr("id AS placeId", "id * 2 AS key").hint("shuffle_hash")
    joined = files.read_partitioned(spark, out).join(keys, "placeId", "left")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows_of(joined.select("brand", "placeId", "n")) == rows_of(rows) and joined.where("key = 2 * placeId").count() == 1000
    files.write_partitioned(rows.where("n < 10"), out)
    assert files.read_partitioned(spark, out).count() == 10
