"""The origin-destination network: edges ``origen -> destino`` whose ``peso`` counts moves, not devices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import share_of_group_total
from pingtrail.functions.clock import is_weekend, month_label, utc_hour
from pingtrail.functions.zones import Zoning, state_of_municipality
from pingtrail.operators.prepare import DEVICE_DAY, get_located_pings
from pingtrail.operators.skew import join_lookup
from pingtrail.operators.tracks import apply_per_track, has_moved, three_stop_routes
from pingtrail.sources.scratch import materialize

EDGE_KEYS = ["origen", "destino"]


def od_matrix(
    moves: DataFrame, by: Sequence[str | Column] = ("obs_date",)
) -> DataFrame:
    """Count moves (``peso``) per origin-destination pair, grouped by date by default."""
    return moves.groupBy(*by, *EDGE_KEYS).agg(F.count("*").alias("peso"))


def to_graph_edges(edges: DataFrame) -> DataFrame:
    """Rename the columns of moves or an OD matrix to the edge schema used by the graph metrics."""
    return edges.withColumnsRenamed(
        {"origen": "src", "destino": "dst", "peso": "weight"}
    )


def travel_links(moves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build undirected edges (``src < dst``) whose ``weight`` counts distinct devices moving in either direction."""
    endpoints = [F.least(*EDGE_KEYS).alias("src"), F.greatest(*EDGE_KEYS).alias("dst")]
    return moves.groupBy(*by, *endpoints).agg(F.count_distinct("caid").alias("weight"))


def node_metrics(edges: DataFrame) -> DataFrame:
    """Compute each zone's daily inbound and outbound degree (``grado``) and strength (``fuerza``)."""
    endpoints = edges.unpivot(["obs_date", "peso"], EDGE_KEYS, "end", "cve_mun")
    is_inbound = F.col("end") == "destino"
    return endpoints.groupBy("obs_date", "cve_mun").agg(
        F.count_if(is_inbound).alias("grado_entrante"),
        F.count_if(~is_inbound).alias("grado_saliente"),
        F.sum(F.when(is_inbound, F.col("peso")).otherwise(0)).alias("fuerza_entrante"),
        F.sum(F.when(~is_inbound, F.col("peso")).otherwise(0)).alias("fuerza_saliente"),
    )


def od_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``zone`` that is an origin or a destination on any date."""
    return edges.select(F.explode(F.array(*EDGE_KEYS)).alias("zone")).distinct()


def _build_date_index(edges: DataFrame) -> DataFrame:
    """Return one row per date in ``edges``, with its 0-based ``frame`` and the ``previous_date`` that has edges."""
    dates = edges.agg(F.sort_array(F.collect_set("obs_date")).alias("dates"))
    indexed_dates = dates.select(
        "dates", F.posexplode("dates").alias("frame", "obs_date")
    )
    return indexed_dates.select(
        "obs_date", "frame", F.get("dates", F.col("frame") - 1).alias("previous_date")
    )


def od_frames(edges: DataFrame, moves_per_width: float = 10) -> DataFrame:
    """Assign each edge a line ``width`` and an animation ``frame``, numbered consecutively from 0."""
    indexed_edges = edges.join(F.broadcast(_build_date_index(edges)), "obs_date")
    return indexed_edges.select(
        "frame",
        "obs_date",
        *EDGE_KEYS,
        "peso",
        (F.col("peso") / moves_per_width).alias("width"),
    )


def network_summary(edges: DataFrame) -> DataFrame:
    """Compute each date's network size, density, reciprocity, and Jaccard edge overlap with the previous date."""
    edges = materialize(edges)
    annotated_edges = edges.join(
        F.broadcast(_build_date_index(edges)), "obs_date"
    ).withColumns(
        {
            "directions": F.count("*").over(
                Window.partitionBy(
                    F.least(*EDGE_KEYS), F.greatest(*EDGE_KEYS), "obs_date"
                )
            ),
            "last_seen": F.lag("obs_date").over(
                Window.partitionBy(*EDGE_KEYS).orderBy("obs_date")
            ),
        }
    )
    totals = annotated_edges.groupBy("obs_date", "previous_date").agg(
        F.count("*").alias("edges"),
        F.sum("peso").alias("moves"),
        F.count_if(F.col("directions") == 2).alias("mutual"),
        F.count_if(F.col("last_seen") == F.col("previous_date")).alias("lasting"),
    )
    node_counts = (
        node_metrics(edges).groupBy("obs_date").agg(F.count("*").alias("nodes"))
    )
    previous_edge_counts = edges.groupBy(F.col("obs_date").alias("previous_date")).agg(
        F.count("*").alias("previous_edges")
    )
    union_size = F.col("edges") + F.col("previous_edges") - F.col("lasting")
    daily = totals.join(node_counts, "obs_date").join(
        previous_edge_counts, "previous_date", "left"
    )
    return daily.select(
        "obs_date",
        "nodes",
        "edges",
        "moves",
        (F.col("edges") / (F.col("nodes") * (F.col("nodes") - 1))).alias("density"),
        (F.col("mutual") / F.col("edges")).alias("reciprocity"),
        (F.col("lasting") / union_size).alias("overlap_previous"),
    )


def top_destinations(moves: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` destinations per origin and month, with their share of the origin's outbound moves."""
    rank_window = Window.partitionBy("origen", "obs_month").orderBy(
        F.desc("peso"), "destino"
    )
    ranked = od_matrix(moves, [month_label().alias("obs_month")]).select(
        "obs_month",
        "origen",
        F.row_number().over(rank_window).alias("dest_rank"),
        "destino",
        "peso",
        share_of_group_total("peso", "origen", "obs_month").alias("share"),
    )
    return ranked.filter(F.col("dest_rank") <= count)


def hourly_matrix(moves: DataFrame) -> DataFrame:
    """Count moves and distinct devices per origin-destination pair, by day type and UTC departure hour."""
    day_type = F.when(is_weekend(), "weekend").otherwise("weekday")
    return moves.groupBy(
        day_type.alias("day_type"), utc_hour("left_ts").alias("utc_hour"), *EDGE_KEYS
    ).agg(F.count("*").alias("peso"), F.count_distinct("caid").alias("devices"))


def state_rollup(moves: DataFrame) -> DataFrame:
    """Roll up moves between municipalities to state level. Subtotal rows have nulls in the rolled-up columns."""
    keys = ["obs_date", "from_state", "to_state"]
    per_device = moves.groupBy(
        *DEVICE_DAY,
        state_of_municipality(F.col("origen")).alias("from_state"),
        state_of_municipality(F.col("destino")).alias("to_state"),
    ).count()
    grouping_sets = [
        keys,
        ["obs_date", "from_state"],
        ["obs_date"],
        ["from_state", "to_state"],
        [],
    ]
    return per_device.groupingSets(grouping_sets, *keys).agg(
        F.sum("count").alias("moves"), F.count_distinct("caid").alias("devices")
    )


def population_weighted(
    moves: DataFrame, homes: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return the daily OD matrix with ``trips``, weighting each device by its home's population per panel device.

    A device whose home has no known, positive population contributes moves but no trips.
    """
    homes = materialize(homes.select(*DEVICE_DAY, "cve_mun_full"))
    populated = municipalities.filter(F.col("population") > 0)
    panel_sizes = (
        homes.groupBy("obs_date", "cve_mun_full")
        .count()
        .join(populated, "cve_mun_full")
    )
    weights = panel_sizes.select(
        "obs_date",
        "cve_mun_full",
        (F.col("population") / F.col("count")).alias("weight"),
    )
    device_weights = join_lookup(
        homes, materialize(weights), ["obs_date", "cve_mun_full"]
    ).drop("cve_mun_full")
    per_device = join_lookup(
        materialize(od_matrix(moves, DEVICE_DAY)), device_weights, DEVICE_DAY, "left"
    )
    return per_device.groupBy("obs_date", *EDGE_KEYS).agg(
        F.sum("peso").alias("peso"),
        F.sum(F.col("peso") * F.coalesce("weight", F.lit(0.0))).alias("trips"),
    )


def public_release(moves: DataFrame, min_devices: int = 10) -> DataFrame:
    """Return daily flows, suppressing those with fewer than ``min_devices`` distinct devices.

    An origin's suppressed flows are pooled under a null destination, which must meet the same threshold.
    """
    flow_keys = ["obs_date", *EDGE_KEYS]

    def aggregate_and_suppress(device_flows: DataFrame) -> DataFrame:
        totals = device_flows.groupBy(*flow_keys).agg(
            F.sum("peso").alias("peso"), F.count_distinct("caid").alias("devices")
        )
        return totals.filter(F.col("devices") >= min_devices)

    per_device = materialize(od_matrix(moves, DEVICE_DAY))
    publishable = materialize(aggregate_and_suppress(per_device))
    suppressed = join_lookup(
        per_device, publishable.select(*flow_keys), flow_keys, "left_anti"
    )
    return publishable.unionByName(
        aggregate_and_suppress(
            suppressed.withColumn("destino", F.lit(None).cast("string"))
        )
    )


def frequent_routes(
    pings: DataFrame, zoning: Zoning, min_devices: int = 5
) -> DataFrame:
    """Return the three-stop routes, including round trips, taken by at least ``min_devices`` devices."""
    routes = three_stop_routes(pings, zoning).groupBy("stop1", "stop2", "stop3")
    route_counts = routes.agg(
        F.count_distinct("caid").alias("devices"), F.count("*").alias("occurrences")
    )
    return route_counts.filter(F.col("devices") >= min_devices)


def heavy_corridors(moves: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the origin-destination pairs that account for at least ``1 / share_denominator`` of all moves.

    Partial aggregation reduces the moves to one counter per pair before the shuffle, so exact counts
    cost no more than a sketch would.
    """
    corridors = materialize(od_matrix(moves, by=()))
    return corridors.filter(
        F.col("peso") * share_denominator >= corridors.agg(F.sum("peso")).scalar()
    )


def travel_time_quantiles(moves: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each pair's p10, p50 and p90 travel time in seconds, with a rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        F.col("arrived_ts") - F.col("left_ts"), [0.1, 0.5, 0.9], accuracy
    )
    return moves.groupBy(*EDGE_KEYS).agg(
        F.count("*").alias("moves"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])),
    )


def zone_outflow(pings: DataFrame, zoning: Zoning) -> DataFrame:
    """Count observed ``devices``, ``moves_out`` and departing devices (``leavers``) per date and ``zone``."""

    def count_departures(track_pings: DataFrame) -> DataFrame:
        arrivals = track_pings.filter(has_moved() | F.col("previous_zone").isNull())
        endpoints = arrivals.unpivot(
            DEVICE_DAY, ["zone", "previous_zone"], "end", "place"
        ).dropna(subset="place")
        departure_count = F.count_if(F.col("end") == "previous_zone")
        return endpoints.groupBy(*DEVICE_DAY, F.col("place").alias("zone")).agg(
            departure_count.alias("left")
        )

    per_device = apply_per_track(
        get_located_pings(pings, zoning),
        lambda track_pings, _: count_departures(track_pings),
    )
    return per_device.groupBy("obs_date", "zone").agg(
        F.count("*").alias("devices"),
        F.sum("left").alias("moves_out"),
        F.count_if(F.col("left") > 0).alias("leavers"),
    )


def outflow_index(outflow: DataFrame, baseline_start: date) -> DataFrame:
    """Add ``travel_index``: outbound moves per device, relative to the same weekday of the baseline week."""
    rate = F.col("moves_out") / F.col("devices")
    in_baseline = F.col("obs_date").between(
        baseline_start, baseline_start + timedelta(days=6)
    )
    baseline = F.max(F.when(in_baseline, rate)).over(
        Window.partitionBy("zone", F.weekday("obs_date"))
    )
    return outflow.withColumn("travel_index", F.try_divide(rate, baseline))
