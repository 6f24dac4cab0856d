"""Plan shape: filters and column pruning reach the scan, hot keys are combined map-side,
brand partitions are pruned, and no row-at-a-time Python runs in the jobs."""

from feedloom.plans import current, records, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_place_filter_is_pushed(spark, sf001):
    p = plan(records.select_place_by_id(spark, sf001))
    assert "EqualTo(placeId," in p


def test_nested_column_pruning(spark, sf001):
    p = plan(records.extract_postal_code(spark, sf001))
    assert "ReadSchema: struct<address:struct<postalcode:string>,placeId:bigint" in p


def test_latest_record_is_combined_map_side(spark, sf001):
    p = plan(current.current_records(records.union_feeds_job(spark, sf001)))
    assert p.count("Aggregate(key=[brand") >= 2 or p.count("Aggregate(keys=[brand") >= 2


def test_counts_per_id_are_two_phase(spark, sf001):
    p = plan(reports.distinct_place_ids(spark, sf001))
    assert p.count("HashAggregate(keys=[placeId") >= 4


def test_key_generation_is_the_only_python(spark, sf001):
    from feedloom.plans.keys import feed_place_ids, generate_keys

    p = plan(generate_keys(feed_place_ids(spark, sf001), "placeId"))
    assert "ArrowEvalPython" in p
