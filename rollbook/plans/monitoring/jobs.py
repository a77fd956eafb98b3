"""Monitoring jobs over database server exports. Each job processes all servers and snapshots in one run."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.monitoring import accounts, sessions
from rollbook.sources.tables import open_tables

# Defaults for the account jobs: look up the administrator, and check whether the owner
# of the student and course tables can create tables.
ADMINISTRATOR = "MANAGER"
TABLE_OWNER = "USER1"
CREATE_TABLE = "CREATE TABLE"


def blocked_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the blocked sessions in each snapshot, with the sid of the blocking session."""
    return sessions.get_blocked_sessions(
        open_tables(spark, input_dir)["session_snapshots"]
    )


def waiting_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the blocked sessions in each snapshot, omitting the sid of the blocking session."""
    return blocked_sessions(spark, input_dir).drop("blocking_session")


def blocking_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List blocking sessions and the number of sessions each one blocks directly."""
    return sessions.get_blocking_sessions(
        open_tables(spark, input_dir)["session_snapshots"]
    )


def mutual_waits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the pairs of sessions that block each other."""
    return sessions.mutual_waits(
        open_tables(spark, input_dir)["session_snapshots"]
    ).drop("username_a", "username_b")


def root_blockers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each waiting session to the root of its blocking chain, which is the session to terminate."""
    return sessions.find_root_blockers(
        open_tables(spark, input_dir)["session_snapshots"]
    )


def deadlock_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find deadlock cycles of any length, each identified by its lowest sid."""
    return sessions.find_deadlocks(open_tables(spark, input_dir)["session_snapshots"])


def wait_episodes(
    spark: SparkSession, input_dir: str, max_gap_seconds: int = 90
) -> DataFrame:
    """Group consecutive snapshots of a blocked session into episodes to measure lock wait duration."""
    return sessions.wait_episodes(
        open_tables(spark, input_dir)["session_snapshots"], max_gap_seconds
    )


def privileges_of(
    spark: SparkSession, input_dir: str, grantee: str = ADMINISTRATOR
) -> DataFrame:
    """List the privileges granted directly to an account on each server."""
    return accounts.privileges_of(open_tables(spark, input_dir)["db_accounts"], grantee)


def has_privilege(
    spark: SparkSession,
    input_dir: str,
    grantee: str = TABLE_OWNER,
    privilege: str = CREATE_TABLE,
) -> DataFrame:
    """Check on each server whether an account holds a privilege directly."""
    return accounts.has_privilege(
        open_tables(spark, input_dir)["db_accounts"], grantee, privilege
    )


def account_status(
    spark: SparkSession, input_dir: str, username: str = ADMINISTRATOR
) -> DataFrame:
    """Report whether a user account exists on each server, and its status."""
    return accounts.get_account_status(
        open_tables(spark, input_dir)["db_accounts"], username
    )


def effective_privileges(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each user's privileges, including those inherited through nested roles."""
    return accounts.resolve_effective_privileges(
        open_tables(spark, input_dir)["db_accounts"]
    )


def sessions_without_open_account(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find users who appear in session snapshots but whose account is locked, expired or missing."""
    tables = open_tables(spark, input_dir)
    return accounts.find_sessions_without_open_account(
        tables["session_snapshots"], tables["db_accounts"]
    )
