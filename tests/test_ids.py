"""Intrusion-detection jobs against their reference SQL, plus the alert message round trip."""

import json
import os

import pytest

from eventide.plans import ids as I
from eventide.plans import ids_sql as S
from tests.oracle import assert_same

CASES = [
    (I.ids_ingest, S.IDS_TYPED),
    (I.ids_quarantine_records, S.QUARANTINED_RECORDS),
    (I.scan_callback_alert, S.SCAN_CALLBACK_ALERTS),
    (I.ids_rule_counts_windowed, S.RULE_COUNTS_PER_TEN_MINUTES),
    (I.ids_late_events, S.LATE_RECORDS),
    (I.host_scan_sessions, S.SCAN_SESSIONS),
    (I.scanner_infection_report, S.SCANNERS_WITH_INFECTED_HOSTS),
    (I.callback_precursor_rules, S.RULES_BEFORE_CALLBACKS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ids_job_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), base, sql)


def test_alert_messages_decode_to_alerts(spark, sf_mid):
    alerts = sorted(tuple(r) for r in I.scan_callback_alert(spark, sf_mid).collect())
    msgs = I.alert_topic_publish(spark, sf_mid).collect()
    assert {m["topic"] for m in msgs} == {"ids-alerts"}
    decoded = []
    for m in msgs:
        v = json.loads(m["value"])
        assert set(v) == set(I.ALERT_COLUMNS) and m["key"] == v["dip"]
        assert isinstance(v["start_time"], int) and isinstance(v["end_time"], int)
        decoded.append(tuple(v[c] for c in I.ALERT_COLUMNS))
    assert sorted(decoded) == alerts and alerts


def test_scan_callback_keyed_by_host(spark):
    # Made-up alerts: two hosts scanned, each calls back later (times in minutes).
    from eventide.plans.ids import scan_callback_alerts
    minute = 60_000
    rows = [(0, 41472, "s1", "h1"), (1, 41472, "s2", "h2"), (2, 41533, "h2", "c"),
            (3, 41533, "h1", "c")]
    df = spark.createDataFrame(
        [(i, t * minute, r, s, d) for i, (t, r, s, d) in enumerate(rows)],
        "kafka_offset long, event_ms long, ruleid long, sip string, dip string")
    df = df.selectExpr("0 as kafka_partition", "*")
    got = sorted(tuple(r)[:5] for r in scan_callback_alerts(df).collect())
    assert got == [(0, 3 * minute, "s1", "h1", "c"), (minute, 2 * minute, "s2", "h2", "c")]
