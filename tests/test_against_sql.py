"""Queries compared with the SQL statements of their expected results, kept beside them, at sf0.01."""

import json
from collections import Counter

import pytest

from beaconflow.plans import analytics, cleaning, config, jobs, offsets
from beaconflow.plans.expected import expected_sql
from tests.helpers import assert_same_rows, duck_rows

CASES = {
    "offset_ranges": offsets.offset_ranges,
    "ledger_current_state": offsets.ledger_current_state,
    "partition_counts": offsets.partition_counts,
    "dedupe_replayed_lines": offsets.dedupe_replayed_lines,
    "expire_cached_offsets": offsets.expire_cached_offsets,
    "sync_offsets": offsets.sync_offsets,
    "resume_with_fallback": offsets.resume_with_fallback,
    "consumer_lag": offsets.consumer_lag,
    "extract_requests": cleaning.extract_requests,
    "ip_to_number": cleaning.ip_to_number,
    "classify_records": cleaning.classify_records,
    "ip_ranges_scan": config.ip_ranges_scan,
    "ip_range_overlaps": config.ip_range_overlaps,
    "offset_ledger_audit": offsets.offset_ledger_audit,
    "resume_from_offsets": offsets.resume_from_offsets,
    "validate_field_config": config.validate_field_config,
    "commit_offsets": offsets.commit_offsets,
    "hourly_app_counts": analytics.hourly_app_counts,
    "daily_active_devices": analytics.daily_active_devices,
    "playback_stats_by_content": analytics.playback_stats_by_content,
    "enrich_geo": cleaning.enrich_geo,
    "unmatched_ip_report": analytics.unmatched_ip_report,
    "reject_summary": offsets.reject_summary,
    "ingest_reconciliation": offsets.ingest_reconciliation,
    "quarantine_rejects": cleaning.quarantine_rejects,
    "touched_partitions": analytics.touched_partitions,
    "late_arrivals": analytics.late_arrivals,
    "geo_traffic_breakdown": analytics.geo_traffic_breakdown,
    "heavy_hitter_devices": analytics.heavy_hitter_devices,
    "top_content_daily": analytics.top_content_daily,
    "payload_key_discovery": analytics.payload_key_discovery,
    "time_parts": cleaning.time_parts,
    "parse_params": cleaning.parse_params,
    "match_appkeys": cleaning.match_appkeys,
    "decode_plain": cleaning.decode_plain,
    "decode_obfuscated": cleaning.decode_obfuscated,
    "device_sessions": analytics.device_sessions,
    "clean_logs": cleaning.clean_logs,
    "project_fields": cleaning.project_fields,
    "resolve_fields": cleaning.resolve_fields,
    "missing_field_rate": analytics.missing_field_rate,
    "device_dimension_upsert": analytics.device_dimension_upsert,
    "replay_offset_range": cleaning.replay_offset_range,
    "idempotent_batch_write": jobs.idempotent_batch_write,
    "app_version_adoption": analytics.app_version_adoption,
}


@pytest.mark.parametrize("name", ["classify_records", "ip_ranges_scan", "offset_ledger_audit", "hourly_app_counts",
                                  "playback_stats_by_content", "enrich_geo", "geo_traffic_breakdown",
                                  "payload_key_discovery", "device_sessions", "decode_obfuscated", "clean_logs"])
def test_odd_rows_match_expected_sql(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(CASES[name](spark, odd), duck_rows(odd, expected_sql(name)))


def _json_or_text(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def test_extract_value_matches_as_parsed_json(spark, sf01):
    # JSON text may differ in escapes and spacing, so values are compared parsed.
    got = Counter((r[0], r[1], r[2], _json_or_text(r[3])) for r in cleaning.extract_value(spark, sf01).collect())
    want = Counter((r[0], r[1], r[2], _json_or_text(r[3])) for r in duck_rows(sf01, expected_sql("extract_value")))
    assert got == want
