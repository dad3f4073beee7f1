"""Check captured URLs against a versioned blocklist as of their fetch time, using only Spark SQL.

Each list entry has a `pattern`, an `action` and the timestamps `listed_at` and `expires_at`. A
pattern is a host, which also matches its subdomains, and an optional path, which also matches its
subpaths. The actions `block` and `allow` apply until the entry expires or a newer entry for the
pattern supersedes it. Any other action, such as `remove`, only closes the previous entry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.frames import attach, digest
from halfstar.operators.joins import lookup
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# Each pattern's history is partitioned into periods of this many seconds, processed separately.
PERIOD_SECONDS = 86_400

# Matches an optional scheme and credentials, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]]*\]|[^/?#:\\\s]*)[^/?#\\]*([^?#]*)"
)


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `blocked` and `rule` columns based on each capture's `url` and `fetched_at` timestamp.

    `rule` is the most specific row of `validity_intervals` that matches the URL and was active at
    fetch time: the longest host wins, then the longest path. Scheme, credentials, port, query,
    fragment, case and empty path segments are ignored, and IP addresses have no parent domains.

    Captures with no matching rule, a null URL or a null timestamp are not blocked. Duplicate rows
    are preserved and get the same result. An empty list blocks nothing, and empty `captures` gives
    empty output.
    """
    intervals, max_depth = materialize_with_metrics(
        validity_intervals(entries),
        labels="coalesce(max(size(split(substring_index(pattern, '/', 1), '[.]'))), 1)",
        segments="coalesce(max(size(split(pattern, '/'))), 1)",
    )
    join_key = digest(
        F.concat(
            F.unix_micros("fetched_at").cast("string"), F.lit(" "), normalize_url("url")
        )
    )
    fetches = captures.select(
        join_key.alias("digest"), normalize_url("url").alias("address"), "fetched_at"
    )
    patterns = F.explode(
        _covering_patterns(F.col("address"), max_depth["labels"], max_depth["segments"])
    )
    candidates = (
        fetches.dropna()
        .distinct()
        .select("digest", "fetched_at", patterns.alias("pattern"))
    )
    listed_patterns = materialize(intervals.select("pattern").distinct())
    candidates = materialize(lookup(candidates, listed_patterns, "pattern", "semi"))

    active_rules = materialize(
        _as_of_join(candidates.select("pattern", "fetched_at").distinct(), intervals)
    )
    specificity = F.array(
        F.length(F.substring_index("pattern", "/", 1)), F.length("pattern")
    )
    matched = lookup(
        candidates, active_rules, ("pattern", "fetched_at"), "inner"
    ).groupBy("digest")
    best_rules = materialize(matched.agg(F.max_by("rule", specificity).alias("rule")))
    drop_materialized(intervals, listed_patterns, candidates, active_rules)
    blocked = F.col("rule.action").eqNullSafe("block")
    return attach(captures, join_key, best_rules, blocked=blocked, rule=F.col("rule"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return `pattern`, `action`, `valid_from` and `valid_to` for each entry that took effect.

    `valid_to` is exclusive, or null if open-ended. Entries without a host, action or `listed_at`
    are ignored. Ties on pattern and `listed_at` are broken by action (`block`, then `allow`, then
    any other), then by latest expiry.
    """
    normalized = entries.select(
        normalize_url("pattern").alias("pattern"), "action", "listed_at", "expires_at"
    )
    priority = F.array_position(F.lit(["allow", "block"]), F.col("action"))
    top_entry = F.max(
        F.struct(priority, F.isnull("expires_at"), "expires_at", "action")
    )
    grouped = normalized.dropna(subset=["pattern", "action", "listed_at"]).groupBy(
        "pattern", "listed_at"
    )
    changes = grouped.agg(top_entry.alias("entry")).withColumn(
        "period", _period("listed_at")
    )

    # Add the next period's first change to each period as a boundary row to close its last interval.
    first_changes = changes.groupBy("pattern", "period").agg(
        F.min("listed_at").alias("listed_at")
    )
    next_listed_at = F.lead("listed_at").over(
        Window.partitionBy("pattern").orderBy("period")
    )
    boundary_rows = first_changes.withColumn("listed_at", next_listed_at).dropna()
    period_window = Window.partitionBy("pattern", "period").orderBy("listed_at")
    intervals = changes.unionByName(boundary_rows, allowMissingColumns=True).select(
        "pattern",
        "entry.action",
        F.col("listed_at").alias("valid_from"),
        F.least("entry.expires_at", F.lead("listed_at").over(period_window)).alias(
            "valid_to"
        ),
    )
    return intervals.filter(
        "action IN ('block', 'allow') AND (valid_to > valid_from) IS NOT FALSE"
    )


def normalize_url(column: str) -> Column:
    """Normalize a URL or pattern to lowercase `host/path`, or null if it has no host."""
    host, path = (
        F.regexp_extract(F.lower(column), _URL_PATTERN, group) for group in (1, 2)
    )
    host = F.nullif(F.btrim(host, F.lit(".")), F.lit(""))
    return F.rtrim(
        F.concat(host, F.regexp_replace(path, r"[/\\]++", "/")), F.lit("/ \t\r\n")
    )


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of domain suffix and path prefix, up to the list's maximum depth."""
    host = F.substring_index(url, "/", 1)
    path = F.substring(url, F.length(host) + 1, F.length(url))

    def truncate_to_depths(text: Column, separator: str, depths: range) -> Column:
        return F.array_distinct(
            F.array(*[F.substring_index(text, separator, n) for n in depths])
        )

    domains = truncate_to_depths(host, ".", range(-1, -max_labels - 1, -1))
    hosts = F.when(host.rlike(r"^\[|^[0-9.]++$"), F.array(host)).otherwise(domains)
    paths = truncate_to_depths(path, "/", range(1, max_segments + 1))
    return F.flatten(
        F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))
    )


def _as_of_join(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the active `rule` per `pattern` and `fetched_at` by forward-filling a merged timeline."""
    rule_events = intervals.selectExpr(
        "pattern", "valid_from AS at", "struct(*) AS rule"
    )
    fetch_events = fetches.withColumn("at", F.col("fetched_at"))
    events = rule_events.unionByName(fetch_events, allowMissingColumns=True).withColumn(
        "period", _period("at")
    )

    # Seed each period with the latest rule from earlier periods. Its null timestamp sorts first.
    pattern_window = Window.partitionBy("pattern").orderBy("period")
    prior_periods = pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_rules = events.groupBy("pattern", "period").agg(
        F.expr("max_by(rule, rule.valid_from) rule")
    )
    seed_rows = latest_rules.withColumn(
        "rule", F.last("rule", ignorenulls=True).over(prior_periods)
    )

    period_window = Window.partitionBy("pattern", "period").orderBy("at")
    timeline = events.unionByName(seed_rows, allowMissingColumns=True)
    rule = F.last("rule", ignorenulls=True).over(period_window).alias("rule")
    matched = timeline.select("pattern", "fetched_at", rule).dropna()
    return matched.filter("(fetched_at < rule.valid_to) IS NOT FALSE")


def _period(column: str) -> Column:
    return F.floor(F.unix_seconds(column) / PERIOD_SECONDS)
