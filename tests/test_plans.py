"""Physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import re

import pytest

from syncwright.operators import changes
from syncwright.plans import activity, changelog, replicas
from syncwright.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ancestors(lines: list[str], index: int) -> list[str]:
    """Operator lines above ``lines[index]`` on its path to the root of the tree string."""
    def depth(line: str) -> int:
        return re.search(r"[A-Za-z*]", line).start()

    out, level = [], depth(lines[index])
    for line in reversed(lines[:index]):
        if depth(line) < level:
            out.append(line)
            level = depth(line)
    return out


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (\w+)", plan)


BATCH_JOBS = [
    replicas.validate_replicas, replicas.missing_user_records, replicas.mismatched_user_fields,
    replicas.kv_to_user_rows, replicas.check_user_documents, changelog.decode_change_messages,
    changelog.user_version_history, activity.daily_active_users, activity.actor_login_drift,
    activity.event_payload_keys, activity.pretty_print_events,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, sf001, job):
    assert "BatchEvalPython" not in plan_of(job(spark, sf001))


def test_python_only_where_json_text_is_checked(spark, sf001):
    for job in [replicas.kv_to_user_rows, replicas.users_to_kv_pairs, changelog.apply_change_log,
                changelog.late_changes, replicas.stale_kv_keys]:
        assert "ArrowEvalPython" not in plan_of(job(spark, sf001)), job.__name__
    plan = plan_of(activity.daily_active_users(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1


def test_validation_report_is_one_shuffle_and_no_join(spark, sf001):
    plan = plan_of(replicas.validate_replicas(spark, sf001))
    assert "Join" not in plan
    assert exchanges(plan).count("hashpartitioning") == 1


def test_ranges_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(changes.read_range(tables.user_changes(spark, sf001), 100, 5000))
    assert "GreaterThan(seq,100)" in plan and "LessThanOrEqual(seq,5000)" in plan
    plan = plan_of(replicas.set_membership_check(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint>" in plan


def test_event_jobs_parse_each_line_once(spark, sf001):
    for job in [activity.daily_active_users, activity.event_payload_keys, activity.actor_login_drift]:
        plan = plan_of(job(spark, sf001))
        assert plan.count("ArrowEvalPython") == 1, job.__name__
        assert "StructField(payload,StringType" not in plan, job.__name__
        assert plan.count("from_json(") <= 1, job.__name__


def test_the_source_is_scanned_without_a_shuffle(spark, sf001):
    plan = plan_of(replicas.scan_source_users(spark, sf001))
    assert not exchanges(plan) and "ReadSchema: struct<user_id:bigint,login:string" in plan


def test_events_meet_their_versions_per_user_and_hour(spark, sf001):
    plan = plan_of(activity.events_with_user_version(spark, sf001))
    # The window over all hours of a user sees one row per hour; that over rows is confined to an hour.
    assert re.search(r"Window \[max\(version#\d+\).*\], \[user_id#\d+L, hour#\d+L\]", plan)
    assert "SinglePartition" not in plan and "ArrowEvalPython" not in plan


def test_lookalikes_are_found_in_one_shuffle_of_shortened_logins(spark, sf001):
    plan = plan_of(replicas.lookalike_users(spark, sf001))
    # One row per login and character: made once, and dealt out by the shortened login alone.
    assert plan.count("Generate explode") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(rest#\d+, \d+\)", plan)) == 1 and "hashpartitioning(place" not in plan
