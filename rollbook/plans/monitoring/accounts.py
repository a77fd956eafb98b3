"""Accounts and privileges. Users and roles share one namespace on each server, and names are compared exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from rollbook.operators.graphs import propagate_labels
from rollbook.operators.joins import lookup_join

ACCOUNT_KEY = ["server_id", "username"]
USER, ROLE = "USER", "ROLE"
OPEN = "OPEN"


def get_direct_grants(accounts: DataFrame) -> DataFrame:
    """Return one row per direct privilege grant, with ``can_pass_on`` set if it has the admin option."""
    return (
        accounts.select(*ACCOUNT_KEY, inline("sys_privs"))
        .filter("privilege IS NOT NULL")
        .select(
            *ACCOUNT_KEY,
            "privilege",
            col("admin_option").eqNullSafe("YES").alias("can_pass_on")
        )
    )


def privileges_of(accounts: DataFrame, grantee: str) -> DataFrame:
    """Return the privileges granted directly to ``grantee`` on each server."""
    return (
        get_direct_grants(accounts.filter(col("username") == grantee))
        .groupBy("server_id", col("username").alias("grantee"), "privilege")
        .agg(when(bool_or("can_pass_on"), "YES").otherwise("NO").alias("admin_option"))
    )


def has_privilege(accounts: DataFrame, grantee: str, privilege: str) -> DataFrame:
    """Check on each server whether ``grantee`` holds ``privilege`` directly, and whether it can grant it to others."""
    matching_grants = when(
        col("username") == grantee,
        F.filter("sys_privs", lambda grant: grant.privilege == privilege),
    )
    return accounts.groupBy("server_id").agg(
        (count_if(array_size(matching_grants) > 0) > 0).alias("granted"),
        (count_if(array_contains(matching_grants.admin_option, "YES")) > 0).alias(
            "can_pass_on"
        ),
    )


def get_account_status(accounts: DataFrame, username: str) -> DataFrame:
    """Return whether the user account exists on each server, and its status."""
    is_target_user = (col("username") == username) & (col("account_type") == USER)
    servers = accounts.select("server_id").distinct()
    matching_accounts = accounts.filter(is_target_user).select(
        "server_id", lit(True).alias("account_exists"), "account_status"
    )
    return servers.join(matching_accounts, "server_id", "left").fillna(
        {"account_exists": False}
    )


def resolve_effective_privileges(accounts: DataFrame) -> DataFrame:
    """Return each user's direct and inherited privileges, with the length of the shortest role chain as ``distance``.

    Nested roles are resolved on the small role-only graph, and users are then joined to the result.
    """
    users, roles = (
        accounts.filter(col("account_type") == account_type)
        for account_type in (USER, ROLE)
    )
    role_privileges = propagate_labels(
        _get_role_edges(roles),
        get_direct_grants(roles).withColumnRenamed("username", "source"),
        ["server_id"],
    ).withColumnRenamed("source", "target")
    inherited = lookup_join(
        _get_role_edges(users), role_privileges, ["server_id", "target"], "inner"
    ).selectExpr(
        "server_id",
        "source AS username",
        "privilege",
        "can_pass_on",
        "int(distance + 1) AS distance",
    )
    return (
        inherited.unionByName(get_direct_grants(users).withColumn("distance", lit(0)))
        .groupBy(*ACCOUNT_KEY, "privilege")
        .agg(
            F.min("distance").alias("distance"),
            bool_or("can_pass_on").alias("can_pass_on"),
        )
    )


def find_sessions_without_open_account(
    snapshots: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find usernames that have sessions on a server but no open user account there."""
    users = accounts.filter(col("account_type") == USER).select(
        *ACCOUNT_KEY, lit(True).alias("account_exists"), "account_status"
    )
    return (
        snapshots.filter("username IS NOT NULL")
        .groupBy(ACCOUNT_KEY)
        .agg(
            count_distinct("sid", "serial_no").alias("session_count"),
            F.max("snapshot_ts").alias("last_seen"),
        )
        .join(users, ACCOUNT_KEY, "left")
        .filter(~col("account_status").eqNullSafe(OPEN))
        .fillna({"account_exists": False})
        .select(*users.columns, "session_count", "last_seen")
    )


def _get_role_edges(accounts: DataFrame) -> DataFrame:
    """Return an edge from each account to each name in its ``granted_roles``."""
    edges = accounts.select(
        "server_id",
        col("username").alias("source"),
        explode("granted_roles").alias("target"),
    )
    return edges.filter("target IS NOT NULL")
