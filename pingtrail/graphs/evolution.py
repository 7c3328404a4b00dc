"""Track how communities change from one date to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.sources.scratch import materialize

_CURRENT_COLUMNS = ["obs_date", "community", "size"]
_PREVIOUS_COLUMNS = ["obs_date", "previous_community", "previous_size"]


def _with_size_and_next_date(memberships: DataFrame) -> DataFrame:
    dates = memberships.agg(F.sort_array(F.collect_set("obs_date"))).scalar()
    next_date = F.get(dates, F.array_position(dates, F.col("obs_date")).cast("int"))
    memberships_with_size = memberships.withColumn(
        "size", F.count("*").over(Window.partitionBy("community", "obs_date"))
    )
    return materialize(memberships_with_size.withColumn("next_date", next_date))


def detect_community_events(
    memberships: DataFrame, min_overlap: float = 0.5
) -> DataFrame:
    """Classify changes in the daily communities (``obs_date, node, community``) between successive dates with data.

    Two communities match if their overlap exceeds ``min_overlap`` as a fraction of the smaller one. Each match is a
    row whose ``event`` is ``split`` if the earlier one has several successors, ``merge`` if the later one has
    several predecessors, ``regroup`` if both hold and ``continue`` if neither does. A community without a
    predecessor gets an ``appear`` row, and one without a successor gets a ``dissolve`` row on the following date.

    Output columns: ``obs_date, event, community, previous_community, size, previous_size, shared``.
    """
    memberships = _with_size_and_next_date(memberships)
    current = memberships.select("node", *_CURRENT_COLUMNS)
    previous = (
        memberships.select("node", "next_date", "community", "size")
        .toDF("node", *_PREVIOUS_COLUMNS)
        .dropna()
    )

    pairs = current.join(previous, ["node", "obs_date"]).groupBy(
        *_CURRENT_COLUMNS, "previous_community", "previous_size"
    )
    overlaps = pairs.agg(F.count("*").alias("shared"))
    matches = materialize(
        overlaps.filter(
            F.col("shared") > min_overlap * F.least("size", "previous_size")
        )
    )

    is_split, is_merge = (
        F.count("*").over(Window.partitionBy(*partition_cols)) > 1
        for partition_cols in (_PREVIOUS_COLUMNS, _CURRENT_COLUMNS)
    )
    event = (
        F.when(is_split & is_merge, "regroup")
        .when(is_split, "split")
        .when(is_merge, "merge")
        .otherwise("continue")
    )
    events = matches.withColumn("event", event)
    for snapshot, join_keys, event_name in (
        (current, _CURRENT_COLUMNS, "appear"),
        (previous, _PREVIOUS_COLUMNS, "dissolve"),
    ):
        unmatched = (
            snapshot.select(*join_keys)
            .distinct()
            .join(matches, join_keys, "left_anti")
            .withColumn("event", F.lit(event_name))
        )
        events = events.unionByName(unmatched, allowMissingColumns=True)
    events = events.select(
        "obs_date",
        "event",
        "community",
        "previous_community",
        "size",
        "previous_size",
        "shared",
    )
    return events.fillna(0)
