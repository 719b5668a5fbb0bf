"""Login jobs against their reference SQL, on the small tables and the odd-rows copy."""

import os

import pytest

from eventide.plans import logins as L
from eventide.plans import logins_sql as S
from tests.oracle import assert_same

CASES = [
    (L.login_lines_ingest, S.LOGIN_TYPED),
    (L.login_lines_quarantine, S.LOGIN_QUARANTINE),
    (L.login_failure_alert, S.FAILED_LOGIN_PAIRS),
    (L.login_failure_alert_unkeyed, S.FAILED_LOGIN_PAIRS_ANY_USER),
    (L.pattern_next, S.A_THEN_NEXT_B),
    (L.pattern_not_next, S.A_THEN_NEXT_NOT_B),
    (L.pattern_followed_by, S.A_THEN_FIRST_LATER_B),
    (L.pattern_followed_by_any, S.A_THEN_ANY_LATER_B),
    (L.pattern_one_or_more, S.A_LOOP_THEN_B_PREFIXES),
    (L.pattern_greedy_loop, S.A_GREEDY_LOOP_THEN_B),
    (L.pattern_times_range, S.A_RUNS_TWO_TO_FOUR),
    (L.pattern_group_repeat, S.A_THEN_TWO_A_B_GROUPS),
    (L.pattern_skip_to_first, S.FOUR_ROW_MATCHES_SKIP_TO_SECOND_STAGE),
    (L.pattern_skip_past_last, S.FOUR_ROW_MATCHES_SKIP_PAST_LAST),
    (L.login_timeout_report, S.LOGIN_THEN_TWO_A_WITH_TIMEOUTS),
    (L.login_skip_to_last, S.A_RUNS_TO_B_SKIP_TO_LAST),
    (L.pattern_tie_break, S.A_THEN_B_BY_EVENT_TIME),
    (L.pattern_any_loop, S.CONTIGUOUS_RUNS_BY_FIRST_EVENT),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_login_job_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), base, sql)
