"""Desired-state checks of host facts against the baseline and hardening policies.

Policies are parameter-sized literal lists. Pairing each host with each
policy item uses a generator (``explode`` of a literal array) rather than a
join, and the checks are anti- and left joins on (host, item).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Packages every server must carry.
REQUIRED_PACKAGES = ("curl", "wget", "git", "jq", "htop", "net-tools", "sysstat", "unzip")

# Insecure packages no server may carry.
BANNED_PACKAGES = ("telnet", "rsh-client")


@dataclass(frozen=True)
class FilePolicy:
    """Expected mode and ownership of one path; ``optional`` paths may be absent."""

    path: str
    mode: str
    owner: str
    group: str
    optional: bool = False


# Hardening policy for sensitive files.
FILE_POLICY = (
    FilePolicy("/etc/passwd", "0644", "root", "root"),
    FilePolicy("/etc/shadow", "0640", "root", "shadow"),
    FilePolicy("/var/log/sre-audit", "0750", "root", "adm"),
    FilePolicy("/etc/ssh/sshd_config", "0600", "root", "root", optional=True),
)


def _hosts(facts: DataFrame) -> DataFrame:
    return facts.select("host").distinct()


def missing_packages(facts: DataFrame, required: Sequence[str] = REQUIRED_PACKAGES) -> DataFrame:
    """Host and required-package pairs with no matching package fact (case-sensitive)."""
    wanted = _hosts(facts).select("host", F.explode(F.array(*[F.lit(p) for p in required])).alias("package"))
    present = facts.filter((F.col("kind") == "package") & F.col("name").isin(*required)).select(
        "host", F.col("name").alias("package")
    )
    return wanted.join(present, ["host", "package"], "left_anti")


def banned_packages(facts: DataFrame, banned: Sequence[str] = BANNED_PACKAGES) -> DataFrame:
    """Distinct host and package pairs for banned packages present (case-sensitive)."""
    return facts.filter((F.col("kind") == "package") & F.col("name").isin(*banned)).select(
        "host", F.col("name").alias("package")
    ).distinct()


def _octal(mode):
    """A file mode as a number, so '644' equals '0644'; null when not octal."""
    return F.when(mode.rlike(r"^[0-7]+$"), F.conv(mode, 8, 10).cast("long"))


def permission_drift(facts: DataFrame, policy: Sequence[FilePolicy] = FILE_POLICY) -> DataFrame:
    """Policy files that are missing or whose mode, owner or group differ.

    Modes compare as octal numbers; owner and group compare as exact text,
    with null differing from any value. Of several differing facts, the
    smallest by (mode, owner, group) is reported.
    """
    spark = facts.sparkSession
    rules = spark.createDataFrame(
        [(p.path, p.mode, p.owner, p.group, p.optional) for p in policy],
        "path string, expected_mode string, expected_owner string, expected_group string, optional boolean",
    )
    paths = [p.path for p in policy]
    files = facts.filter((F.col("kind") == "file") & F.col("name").isin(*paths)).select(
        "host", F.col("name").alias("path"), "mode", "owner", "group_name"
    )
    # The rule table is as small as the policy itself.
    checked = files.join(F.broadcast(rules), "path")
    differs = (
        ~F.coalesce(_octal(F.col("mode")) == _octal(F.col("expected_mode")), F.lit(False))
        | ~F.col("owner").eqNullSafe(F.col("expected_owner"))
        | ~F.col("group_name").eqNullSafe(F.col("expected_group"))
    )
    drift = checked.filter(differs).groupBy(
        "host", "path", "expected_mode", "expected_owner", "expected_group"
    ).agg(F.min(F.struct("mode", "owner", "group_name")).alias("a")).select(
        "host", "path", F.lit("drift").alias("issue"), "expected_mode",
        F.col("a.mode").alias("actual_mode"), "expected_owner",
        F.col("a.owner").alias("actual_owner"), "expected_group",
        F.col("a.group_name").alias("actual_group"),
    )
    required_rules = [p for p in policy if not p.optional]
    wanted = _hosts(facts).select(
        "host", F.explode(F.array(*[F.lit(p.path) for p in required_rules])).alias("path")
    )
    absent = wanted.join(files.select("host", "path"), ["host", "path"], "left_anti").join(
        F.broadcast(rules), "path"
    ).select(
        "host", "path", F.lit("missing").alias("issue"), "expected_mode",
        F.lit(None).cast("string").alias("actual_mode"), "expected_owner",
        F.lit(None).cast("string").alias("actual_owner"), "expected_group",
        F.lit(None).cast("string").alias("actual_group"),
    )
    return drift.unionByName(absent)


def compliance_report(facts: DataFrame, missing: DataFrame | None = None,
                      banned: DataFrame | None = None, drift: DataFrame | None = None) -> DataFrame:
    """Violation counts and a measured compliance status per host."""
    missing = missing_packages(facts) if missing is None else missing
    banned = banned_packages(facts) if banned is None else banned
    drift = permission_drift(facts) if drift is None else drift
    tagged = (
        missing.select("host", F.lit("missing").alias("kind"))
        .unionByName(banned.select("host", F.lit("banned").alias("kind")))
        .unionByName(drift.select("host", F.lit("drift").alias("kind")))
    )
    counts = tagged.groupBy("host").agg(
        F.count_if(F.col("kind") == "missing").cast("long").alias("missing_packages"),
        F.count_if(F.col("kind") == "banned").cast("long").alias("banned_packages"),
        F.count_if(F.col("kind") == "drift").cast("long").alias("permission_violations"),
    )
    report = _hosts(facts).join(counts, "host", "left").select(
        "host",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("missing_packages", "banned_packages", "permission_violations")],
    )
    total = F.col("missing_packages") + F.col("banned_packages") + F.col("permission_violations")
    return report.withColumn("violations", total).withColumn(
        "status", F.when(F.col("violations") == 0, "compliant").otherwise("non-compliant")
    )


# Equivalent SQL (DuckDB dialect) over the stored tables, used to test the
# operators above.

MISSING_PACKAGES_SQL = """
SELECT h.host, p.package
FROM (SELECT DISTINCT host FROM host_facts) h,
     (VALUES ('curl'), ('wget'), ('git'), ('jq'), ('htop'), ('net-tools'), ('sysstat'), ('unzip')) p(package)
WHERE NOT EXISTS (SELECT 1 FROM host_facts f WHERE f.host = h.host AND f.kind = 'package' AND f.name = p.package)
"""

BANNED_PACKAGES_SQL = """
SELECT DISTINCT host, name AS package FROM host_facts WHERE kind = 'package' AND name IN ('telnet', 'rsh-client')
"""
