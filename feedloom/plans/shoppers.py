"""Customer e-mail protection and duplicate detection over ``shoppers``.

E-mails are encrypted with each customer's own key from ``shopper_keys``; no key is made
here. The protected rows are saved as a named catalog table, which key holders read back
by name and decrypt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import fernet
from feedloom.operators.joins import keyed_join
from feedloom.plans.keys import classify_keys
from feedloom.sources.files import save_table
from feedloom.workspace import join, run_dir, table_name

COLUMNS = ["ID", "EMAIL", "customer_pseudo_id"]


@dataclass
class Protected:
    table: str
    rows: DataFrame
    withheld: int


def usable_shopper_keys(spark: SparkSession, folder: str) -> DataFrame:
    keys = spark.read.parquet(join(folder, "shopper_keys.parquet"))
    return classify_keys(keys, "ID")[0]


def protect_emails(spark: SparkSession, shoppers: DataFrame, keys: DataFrame, name: str,
                   path: str | None = None) -> Protected:
    """Encrypt EMAIL per customer and save the rows with a usable key as table ``name``.

    Rows whose ID has no usable key are withheld; their number is reported.
    """
    material = keys.select("ID", fernet.key_material(F.col("encryption_key")).alias("_km"))
    joined = keyed_join(shoppers.select(*COLUMNS), material, "ID", "left")
    withheld = joined.where(F.col("_km").isNull()).count()
    sealed = joined.where(F.col("_km").isNotNull()).withColumn(
        "EMAIL", fernet.encrypt_with(F.col("EMAIL"), F.col("_km"))
    ).select(*COLUMNS)
    return Protected(name, save_table(sealed, name, path), withheld)


def reveal_emails(spark: SparkSession, name: str, keys: DataFrame) -> DataFrame:
    """The protected table read by name, e-mails verified and decrypted per customer."""
    rows = spark.table(name)
    material = keys.select("ID", fernet.key_material(F.col("encryption_key")).alias("_km"))
    joined = keyed_join(rows, material, "ID", "left")
    km = F.when(F.col("_km").isNull(), F.raise_error(F.lit("stored row without a key"))).otherwise(F.col("_km"))
    return joined.withColumn("EMAIL", fernet.decrypt_with(F.col("EMAIL"), km)).select(*COLUMNS)


def _protect(spark: SparkSession, folder: str) -> Protected:
    shoppers = spark.read.parquet(join(folder, "shoppers.parquet"))
    name = table_name("protected_shoppers")
    return protect_emails(spark, shoppers, usable_shopper_keys(spark, folder), name,
                          join(run_dir(spark, "protected_shoppers"), name))


def protect_shopper_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt customer e-mails with each customer's key; the saved table, read by name."""
    return _protect(spark, folder).rows


def reveal_shopper_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Protect the e-mails, then read the table back by name and decrypt it."""
    protected = _protect(spark, folder)
    return reveal_emails(spark, protected.table, usable_shopper_keys(spark, folder))


def shopper_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised e-mail addresses (spaces trimmed, lower case) held by two or more IDs.

    Pairs are made distinct first, with map-side combining, so a popular address costs one
    row per distinct ID, which is also the size of its output list.
    """
    shoppers = spark.read.parquet(join(folder, "shoppers.parquet"))
    norm = F.lower(F.trim(F.col("EMAIL"), F.lit(" ")))
    pairs = shoppers.select(norm.alias("email_normalized"), "ID") \
        .where((F.col("email_normalized") != "") & F.col("email_normalized").contains("@")).distinct()
    out = pairs.groupBy("email_normalized").agg(F.array_sort(F.collect_list("ID")).alias("ids"))
    return out.withColumn("id_count", F.size("ids").cast("int")).where(F.col("id_count") >= 2)


SHOPPER_EMAIL_DUPLICATES_SQL = """
SELECT lower(trim(EMAIL, ' ')) AS email_normalized, list_sort(list(DISTINCT ID)) AS ids,
       CAST(count(DISTINCT ID) AS INTEGER) AS id_count
FROM shoppers
WHERE EMAIL IS NOT NULL AND trim(EMAIL, ' ') <> '' AND contains(EMAIL, '@')
GROUP BY 1 HAVING count(DISTINCT ID) >= 2
"""
REVEAL_SHOPPER_EMAILS_SQL = """
SELECT ID, EMAIL, customer_pseudo_id FROM shoppers WHERE ID IN (
  SELECT ID FROM shopper_keys WHERE ID IS NOT NULL
    AND coalesce(regexp_full_match(encryption_key, '[A-Za-z0-9_-]{43}='), false)
  GROUP BY ID HAVING count(DISTINCT encryption_key) = 1)
"""
