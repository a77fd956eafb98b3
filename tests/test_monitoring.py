"""Tests for the session and privilege jobs, using synthetic exports small enough to verify by hand."""

from datetime import datetime

import pytest

from rollbook.plans.monitoring import jobs
from tests.support import collect_sorted_rows, write_exports

NOON = datetime(2024, 12, 2, 12)
LATER = datetime(2024, 12, 2, 12, 1)

# Noon snapshot: 3 -> 2 -> 1 is a wait chain; 4 and 5 are deadlocked and 6 waits on 5; 7's blocker is missing.
BLOCKER_BY_SESSION = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 5, 7: 99}
SESSIONS = [
    (1, NOON, sid, 10 * sid, "ACTIVE", f"USER{sid}", blocker)
    for sid, blocker in BLOCKER_BY_SESSION.items()
]
ACCOUNTS = [
    (
        "MANAGER",
        1,
        "USER",
        "OPEN",
        [("CREATE USER", "NO"), ("CREATE USER", "YES"), ("CREATE SESSION", "NO")],
        None,
    ),
    ("USER1", 1, "USER", "OPEN", [("CREATE TABLE", "NO")], []),
    ("manager", 2, "USER", "LOCKED", [("DROP USER", "NO")], None),
    ("USER1", 2, "USER", "OPEN", None, ["CLERK", "UNKNOWN"]),
    ("CLERK", 2, "ROLE", None, [("CREATE SESSION", "NO")], ["BUILDER"]),
    (
        "BUILDER",
        2,
        "ROLE",
        None,
        [("CREATE TABLE", "YES"), ("CREATE SESSION", "YES")],
        ["CLERK"],
    ),
]


@pytest.fixture(scope="module")
def servers(tmp_path_factory) -> str:
    later_reverse_wait = (1, LATER, 1, 10, "ACTIVE", None, 2)
    snapshots = [*SESSIONS, *SESSIONS[3:5], later_reverse_wait]
    return write_exports(
        tmp_path_factory.mktemp("servers"),
        session_snapshots=snapshots,
        db_accounts=ACCOUNTS,
    )


def test_blocked_and_waiting_sessions_are_deduplicated(spark, servers):
    blocked = [*SESSIONS[1:], (1, LATER, 1, 10, "ACTIVE", None, 2)]
    assert collect_sorted_rows(jobs.blocked_sessions(spark, servers)) == blocked
    assert collect_sorted_rows(jobs.waiting_sessions(spark, servers)) == [
        row[:-1] for row in blocked
    ]


def test_blocking_sessions_include_blockers_missing_from_snapshot(spark, servers):
    noon_df = jobs.blocking_sessions(spark, servers).filter(f"snapshot_ts = '{NOON}'")
    assert collect_sorted_rows(
        noon_df, "sid", "waiter_count", "username", "is_waiting"
    ) == [
        (1, 1, "USER1", False),
        (2, 1, "USER2", True),
        (4, 1, "USER4", True),
        (5, 2, "USER5", True),
        (99, 1, None, None),
    ]


def test_deadlocks_are_detected_per_snapshot(spark, servers):
    assert collect_sorted_rows(jobs.mutual_waits(spark, servers)) == [(1, NOON, 4, 5)]
    assert collect_sorted_rows(jobs.deadlock_cycles(spark, servers)) == [
        (1, NOON, 4, 4, 2),
        (1, NOON, 5, 4, 2),
    ]


def test_each_wait_resolves_to_its_root_blocker(spark, servers):
    assert collect_sorted_rows(
        jobs.root_blockers(spark, servers),
        "sid",
        "root_sid",
        "chain_length",
        "deadlocked",
    ) == [
        (1, 2, 1, False),
        (2, 1, 1, False),
        (3, 1, 2, False),
        *((sid, None, None, True) for sid in (4, 5, 6)),
        (7, 99, 1, False),
    ]


def test_direct_privileges_match_username_case_sensitively(spark, servers):
    assert collect_sorted_rows(jobs.privileges_of(spark, servers)) == [
        (1, "MANAGER", "CREATE SESSION", "NO"),
        (1, "MANAGER", "CREATE USER", "YES"),
    ]
    assert collect_sorted_rows(jobs.has_privilege(spark, servers)) == [
        (1, True, False),
        (2, False, False),
    ]
    assert collect_sorted_rows(jobs.account_status(spark, servers)) == [
        (1, True, "OPEN"),
        (2, False, None),
    ]


def test_privileges_are_inherited_through_cyclic_role_grants(spark, servers):
    inherited_df = jobs.effective_privileges(spark, servers).filter("distance > 0")
    assert collect_sorted_rows(inherited_df) == [
        (2, "USER1", "CREATE SESSION", 1, True),
        (2, "USER1", "CREATE TABLE", 2, True),
    ]
