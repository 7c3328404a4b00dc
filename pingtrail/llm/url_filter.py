"""Point-in-time filtering of web captures against a URL blocklist. Only built-in Spark functions are used.

The blocklist is a table of effective-dated entries:

- ``target``: a host (including its subdomains), optionally with a path prefix (including everything below it).
- ``action``: ``block``, ``allow`` (an exception to a broader block) or ``remove`` (the target is no longer listed).
- ``listed_on``: the date on which the entry takes effect. It supersedes the target's previous entry.
- ``expires_on``: the exclusive end date, or null.
- ``category``: why the target is listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pingtrail.functions.clock import utc_date
from pingtrail.llm.documents import unique_column_name
from pingtrail.operators.skew import join_lookup
from pingtrail.sources.scratch import materialize

# In ascending order of precedence, for entries with the same target and date.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = ("blocked", "matched_target", "category", "valid_from", "valid_to")
# Range join bin size. The join key is (target, period), so a capture matches at most this many intervals per target.
PERIOD_DAYS = 128

# Scheme, user, host, port and path.
_URL = r"^\s*+(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"


def _parse_url(url: Column) -> dict[str, Column]:
    """Split a URL into lowercase host ``labels`` and path ``segments``, dropping empty ones."""
    host, path = (F.regexp_extract(F.lower(url), _URL, group) for group in (1, 2))
    return {
        "labels": F.array_remove(F.split(host, r"\."), ""),
        "segments": F.array_remove(F.split(path, "/"), ""),
    }


def _format_target(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _period_index(day: Column) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``target, action, category, valid_from, valid_to`` (exclusive; null if open-ended) and target depths.

    A target's intervals never overlap. Entries without a host, a date or a known action are ignored. Entries are
    deduplicated per target and date, preferring the strictest action, then the latest expiry, then the alphabetically
    last category. This bounds each window partition by the number of dates, however often the target was reported.
    """
    action = F.lower(F.trim("action"))
    labels = F.col("labels")
    segments = F.col("segments")
    strictness = F.array_position(F.array(*map(F.lit, ACTIONS)), action)
    expiry = F.col("expires_on").cast("date")
    entry = F.struct(
        strictness.alias("strictness"),
        expiry.isNull().alias("lasting"),
        expiry.alias("expires_on"),
        F.col("category").cast("string").alias("category"),
        action.alias("action"),
    )
    dated_entries = entries.select(
        "target",
        F.col("listed_on").cast("date").alias("valid_from"),
        entry.alias("entry"),
    )
    valid_entries = dated_entries.withColumns(_parse_url(F.col("target"))).filter(
        (F.size(labels) > 0)
        & F.col("valid_from").isNotNull()
        & (F.col("entry.strictness") > 0)
    )
    deduplicated = valid_entries.groupBy(
        _format_target(labels, segments).alias("target"),
        F.size(labels).alias("host_depth"),
        F.size(segments).alias("path_depth"),
        "valid_from",
    ).agg(F.max("entry").alias("entry"))
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("target").orderBy("valid_from")
    )
    intervals = deduplicated.withColumn(
        "valid_to", F.least(next_valid_from, F.col("entry.expires_on"))
    ).select(
        "target",
        "entry.action",
        "entry.category",
        "valid_from",
        "valid_to",
        "host_depth",
        "path_depth",
    )
    return intervals.filter(
        (F.col("action") != "remove") & _is_valid_on(F.col("valid_from"))
    )


def _is_valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & F.coalesce(
        day < F.col("valid_to"), F.lit(True)
    )


def _compute_interval_bounds(intervals: DataFrame) -> Row:
    """Return the maximum host depth (``labels``), path depth (``segments``) and interval start ``period``."""
    return intervals.agg(
        F.coalesce(F.max("host_depth"), F.lit(1)).alias("labels"),
        F.coalesce(F.max("path_depth"), F.lit(0)).alias("segments"),
        F.coalesce(F.max(_period_index(F.col("valid_from"))), F.lit(0)).alias("period"),
    ).first()


def _find_most_specific_entries(
    lookup_keys: DataFrame, intervals: DataFrame, bounds: Row
) -> DataFrame:
    """Return ``stem, day, entry`` with the most specific interval for each ``stem, day`` that has a match."""

    # No interval starts after the blocklist's last period, so later periods are clamped to it.
    def clamped_period(day: Column) -> Column:
        return F.least(_period_index(day), F.lit(bounds.period))

    periods = F.sequence(
        clamped_period(F.col("valid_from")), clamped_period(F.date_sub("valid_to", 1))
    )
    binned_intervals = intervals.withColumn("period", F.explode(periods))

    # Every combination of host suffix and path prefix is a candidate target for the URL.
    labels = F.col("labels")
    segments = F.col("segments")
    host_depths = F.sequence(F.lit(1), F.size(labels))
    path_depths = F.sequence(F.lit(0), F.size(segments))
    parsed = lookup_keys.withColumns(_parse_url(F.col("stem"))).filter(
        (F.size(labels) > 0) & F.col("day").isNotNull()
    )
    exploded = parsed.withColumn("host_cut", F.explode(host_depths)).withColumn(
        "path_cut", F.explode(path_depths)
    )
    target = _format_target(
        F.slice(labels, -F.col("host_cut"), F.col("host_cut")),
        F.slice(segments, 1, F.col("path_cut")),
    )
    candidates = exploded.select(
        "stem",
        "day",
        target.alias("target"),
        clamped_period(F.col("day")).alias("period"),
    )

    matches = join_lookup(candidates, binned_intervals, ["target", "period"]).filter(
        _is_valid_on(F.col("day"))
    )
    entry = F.struct(
        "host_depth",
        "path_depth",
        "target",
        "action",
        "category",
        "valid_from",
        "valid_to",
    )
    return matches.groupBy("stem", "day").agg(F.max(entry).alias("entry"))


def _with_matched_entry(
    captures: DataFrame, entries: DataFrame, entry_col: str
) -> DataFrame:
    """Add the matching entry, looked up once per date and stem (the URL truncated to the maximum target depth)."""
    intervals = materialize(build_validity_intervals(entries))
    url_parts = _parse_url(F.col("url").cast("string"))
    bounds = _compute_interval_bounds(intervals)
    stem_col = unique_column_name(captures, "stem")
    day_col = unique_column_name(captures, "fetched_on")
    host = F.substring_index(F.concat_ws(".", url_parts["labels"]), ".", -bounds.labels)
    keyed = captures.withColumns(
        {
            stem_col: _format_target(
                host, F.slice(url_parts["segments"], 1, bounds.segments)
            ),
            day_col: utc_date(F.unix_seconds(F.col("fetched_at").cast("timestamp"))),
        }
    )
    matches = _find_most_specific_entries(
        keyed.select(stem_col, day_col).toDF("stem", "day").distinct(),
        intervals,
        bounds,
    )
    return join_lookup(
        keyed,
        materialize(matches.toDF(stem_col, day_col, entry_col)),
        [stem_col, day_col],
        "left",
    ).drop(stem_col, day_col)


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add or overwrite the ``VERDICT_COLUMNS`` on captures with ``url`` and ``fetched_at`` columns.

    Among the matching entries valid on the UTC fetch date, the longest host takes precedence, then the longest path.
    Case, scheme, user, port, query and fragment are ignored. A capture with no matching entry, no host or no
    timestamp is not blocked and has nulls in the other verdict columns. Duplicate captures are preserved, while
    duplicate entries count once. An empty blocklist blocks nothing.
    """
    entry_col = unique_column_name(captures, "entry")
    entry = F.col(entry_col)
    details = (
        entry[field] for field in ("target", "category", "valid_from", "valid_to")
    )
    verdict = dict(
        zip(VERDICT_COLUMNS, [entry["action"].eqNullSafe("block"), *details])
    )
    return (
        _with_matched_entry(captures, entries, entry_col)
        .withColumns(verdict)
        .drop(entry_col)
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the rows of ``captures`` that ``classify_captures`` does not mark as blocked."""
    entry_col = unique_column_name(captures, "entry")
    return (
        _with_matched_entry(captures, entries, entry_col)
        .filter(~F.col(entry_col)["action"].eqNullSafe("block"))
        .drop(entry_col)
    )
