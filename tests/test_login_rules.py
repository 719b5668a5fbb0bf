"""Login rules against plain search on made-up logins, and against reference SQL; the break-in stream over a restart."""

import datetime as dt
import os
import random
import re
import uuid

import pytest

from eventide.operators.sequence_rules import SequenceRule, longest_matches, take_turns
from eventide.plans.login_rules import RULES, login_rule_book, longest_failure_run
from eventide.plans.logins_sql import BREAK_INS, LONGEST_FAILURE_RUNS
from eventide.sources.feeds import login_events
from eventide.streaming.logins import login_breakin_alert
from tests.oracle import assert_same

MORE_RULES = RULES | {"range": "A{1,3} B?", "any": "[^a]{2}", "nested": "((A B?){2} C*)+ a{0,2}"}


def plain(rows, rules, seconds):
    """Try every run of every user's logins against Python's own regular expressions."""
    users, out = {}, []
    for user, at, seq, kind in sorted(rows, key=lambda r: r[1:3]):
        users.setdefault(user, []).append((at, seq, kind if kind in "ABCab" else "z"))
    for name, rule in rules.items():
        spelled = re.compile(rule.replace(" ", ""))
        for user, own in users.items():
            i = 0
            while i < len(own):
                ends = [j for j in range(i, len(own)) if own[j][0] - own[i][0] < dt.timedelta(seconds=seconds)
                        and spelled.fullmatch("".join(k for *_, k in own[i:j + 1]))]
                if ends:
                    out.append((name, user, own[i][1], own[ends[-1]][1], ends[-1] - i + 1))
                i = ends[-1] + 1 if ends else i + 1
    return sorted(out, key=str)


@pytest.mark.parametrize("within,bucket", [("60 seconds", "60 seconds"), ("7 seconds", "10 seconds"), ("60 seconds", "10 minutes")])
def test_rules_match_plain_search(spark, within, bucket):
    r = random.Random(5)
    start = dt.datetime(2026, 3, 2)
    rows = [(r.choice(["u", "u", "u", "v", None]), start + dt.timedelta(seconds=r.randrange(900)), i, r.choice(["A", "B", "C", "a", "b", "other"]))
            for i in range(1500)]
    events = spark.createDataFrame(rows, "user_id string, arrival_ts timestamp, line_seq long, type string").repartition(3)
    found = take_turns(longest_matches(events, MORE_RULES, "user_id", "arrival_ts", "line_seq", "type", within, bucket), ["rule", "user_id"], within, bucket)
    got = sorted((tuple(x) for x in found.select("rule", "user_id", "start", "end", "events").collect()), key=str)
    assert got == plain(rows, MORE_RULES, int(within.split()[0]))


@pytest.mark.parametrize("rule", ["(A", "A)", "+A", "{2}A"])
def test_misspelled_rules_are_refused(rule):
    with pytest.raises(ValueError):
        SequenceRule(rule)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_login_rule_book_finds_what_plain_search_finds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = login_events(spark.read.parquet(f"{base}/login_lines.parquet")).select("user_id", "arrival_ts", "line_seq", "type").collect()
    got = sorted((tuple(x) for x in login_rule_book(spark, base).collect()), key=str)
    assert got == plain([tuple(x) for x in rows], RULES, 60)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failure_runs_and_break_ins_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(longest_failure_run(spark, base), base, LONGEST_FAILURE_RUNS)
    assert_same(login_breakin_alert(spark, base), base, BREAK_INS)


def test_break_in_is_found_over_a_restart(spark, tmp_path):
    """The stream stops in the middle of a run of failures and goes on in a second process run."""
    start, job = dt.datetime(2026, 3, 2), uuid.uuid4().hex
    kinds = ["B", "A", "B", "B", "C", "A", "B", "B", "C", "C", "A", "B", "B", "A"]  # made up for the test
    lines = [(i, start + dt.timedelta(seconds=i), f"7 {i} {kind}") for i, kind in enumerate(kinds)]
    for part in (lines[:4], lines[4:12], lines[12:], []):
        if part:
            spark.createDataFrame(part, "line_seq long, arrival_ts timestamp, line string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/login_lines.parquet")
        got = login_breakin_alert(spark, str(tmp_path), job)
    assert sorted(tuple(x) for x in got.collect()) == [("7", 2, 2, 4, 5), ("7", 11, 2, None, 13)]
