"""Physical-plan checks: no Python UDFs, no nested-loop joins, one parse per level."""

from beaconflow.plans import cleaning


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized_text(spark, df):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000000")
    spark.conf.set("spark.sql.maxPlanStringLength", str(2 ** 30))
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_clean_logs_plan(spark, sf01):
    df = cleaning.clean_logs(spark, sf01)
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    text = _optimized_text(spark, df)
    # One parse of the payload and one of its nested value object.
    assert text.count("from_json(") == 2, text.count("from_json(")


def test_analytics_parse_once(spark, sf01):
    from beaconflow.plans import analytics

    for fn in (analytics.hourly_app_counts, analytics.device_sessions, analytics.playback_stats_by_content):
        text = _optimized_text(spark, fn(spark, sf01))
        assert text.count("from_json(") == 2, (fn.__name__, text.count("from_json("))
        assert text.count("UrlCodec") == 2, fn.__name__


def test_filters_on_parsed_columns_stay_above_the_parse(spark, sf01):
    from pyspark.sql import functions as F

    from beaconflow.plans.common import classified_lines

    df = classified_lines(spark, sf01).where(F.col("top")["uuid"].isNotNull() & (F.col("itime") != ""))
    text = _optimized_text(spark, df)
    assert text.count("from_json(") == 1
    assert df.count() >= 0


def test_range_join_falls_back_to_a_shuffled_equi_join(spark, sf01):
    from pyspark.sql import functions as F

    from beaconflow.operators.geo import GeoLookup, enrich_geo, geo_lookup
    from beaconflow.operators.sizing import BROADCAST_MAX_BYTES

    ranges = spark.read.parquet(f"{sf01}/ip_ranges.parquet")
    events = spark.range(0, 1000).select((F.col("id") * 4_000_000).alias("ip_num"))
    small = enrich_geo(events, ranges)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()
    # Beyond the proven bound the lookup is not broadcast; the join still uses the bucket key.
    big = GeoLookup(geo_lookup(ranges), BROADCAST_MAX_BYTES + 1)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = enrich_geo(events, big)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "NestedLoopJoin" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert enrich_geo(events, big).count() == 1000
