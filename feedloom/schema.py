"""Declared schemas.

The feeds arrive with drifting schemas; everything downstream is written against
``FEED_SCHEMA``, the full place-record schema, and ``conform`` brings each feed to it.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("cityName", T.StringType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("countryName", T.StringType()),
        T.StructField("houseNumber", T.StringType()),
        T.StructField("postalcode", T.StringType()),
        T.StructField("streetName", T.StringType()),
    ]
)
ENSIGN = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
GEO = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)
OPENING_HOURS_ENTRY = T.StructType(
    [
        T.StructField("closes", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("isOpenForTheDay", T.BooleanType()),
        T.StructField("isToday", T.BooleanType()),
        T.StructField("opens", T.LongType()),
    ]
)
PLACE_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("longName", T.StringType()),
        T.StructField("placeTypeDescription", T.StringType()),
    ]
)
CLOSURE = T.StructType([T.StructField("from", T.StringType()), T.StructField("till", T.StringType())])

# The full place-record schema every feed is conformed to, in published column order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("address", ADDRESS),
        T.StructField("branchId", T.StringType()),
        T.StructField("commercialName", T.StringType()),
        T.StructField("ensign", ENSIGN),
        T.StructField("geoCoordinates", GEO),
        T.StructField("handoverServices", T.ArrayType(T.StringType())),
        T.StructField("isActive", T.BooleanType()),
        T.StructField("moreInfoUrl", T.StringType()),
        T.StructField("placeId", T.LongType()),
        T.StructField("placeSearchOpeningHours", T.ArrayType(OPENING_HOURS_ENTRY)),
        T.StructField("placeType", PLACE_TYPE),
        T.StructField("routeUrl", T.StringType()),
        T.StructField("sellingPartners", T.ArrayType(T.StringType())),
        T.StructField("sourceStatus", T.StringType()),
        T.StructField("temporaryClosures", T.ArrayType(CLOSURE)),
        T.StructField("extractedAt", T.TimestampType()),
        T.StructField("deliveredAt", T.TimestampType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Conformed feed rows carry the brand tag first.
TAGGED_FEED_SCHEMA = T.StructType([T.StructField("brand", T.StringType())] + FEED_SCHEMA.fields)
TAGGED_COLUMNS = [f.name for f in TAGGED_FEED_SCHEMA.fields]

# Stored key tables: one row per (entity id, key).
PLACE_KEY_SCHEMA = T.StructType(
    [T.StructField("placeId", T.LongType()), T.StructField("encryption_key", T.StringType())]
)
SHOPPER_KEY_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType()), T.StructField("encryption_key", T.StringType())]
)
SHOPPER_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("EMAIL", T.StringType()),
        T.StructField("customer_pseudo_id", T.StringType()),
    ]
)

# Record identity and event-time columns copied into most per-row outputs.
ROW_ID_COLUMNS = ["brand", "placeId", "extractedAt", "deliveredAt"]
