import pytest

from feedloom.plans import places, records
from helpers import assert_same

CASES = [
    (places.places_per_brand_province, places.PLACES_PER_BRAND_PROVINCE_SQL),
    (records.tag_source, records.TAG_SOURCE_SQL),
    (records.union_feeds_job, records.UNION_FEEDS_SQL),
    (records.conform_feed_schema, records.CONFORM_FEED_SCHEMA_SQL),
    (records.add_default_columns, records.ADD_DEFAULT_COLUMNS_SQL),
    (records.drop_columns, records.DROP_COLUMNS_SQL),
    (records.extract_postal_code, records.EXTRACT_POSTAL_CODE_SQL),
    (records.extract_lat_long, records.EXTRACT_LAT_LONG_SQL),
    (records.flatten_struct_fields, records.FLATTEN_STRUCT_FIELDS_SQL),
    (records.update_nested_field, records.UPDATE_NESTED_FIELD_SQL),
    (records.select_place_by_id, records.SELECT_PLACE_BY_ID_SQL),
    (records.split_closure_arrays, records.SPLIT_CLOSURE_ARRAYS_SQL),
    (records.filter_non_blank_services, records.FILTER_NON_BLANK_SERVICES_SQL),
    (records.explode_services, records.EXPLODE_SERVICES_SQL),
    (records.flatten_closures, records.FLATTEN_CLOSURES_SQL),
    (records.flatten_opening_hours, records.FLATTEN_OPENING_HOURS_SQL),
    (records.drop_duplicate_rows, records.DROP_DUPLICATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_preview_is_ordered_prefix(spark, sf001):
    rows = records.preview_places(spark, sf001, n=7).collect()
    assert len(rows) == 7
    keys = [(r.brand, r.placeId, r.extractedAt, r.deliveredAt) for r in rows]
    assert keys == sorted(keys)


def test_preview_matches_sql(spark, sf001):
    assert_same(records.preview_places(spark, sf001), sf001, records.PREVIEW_PLACES_SQL)
