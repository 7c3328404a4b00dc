"""Build the contact network from residents who are in the same tract during the same time bin.

Pings are first aggregated into cells: counts per home tract, time bin and visited tract. Pairs are generated only
between home tracts, never devices or pings, and metrics with a closed form skip pair generation entirely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import share_of_group_total
from pingtrail.operators.homes import infer_first_ping_homes
from pingtrail.operators.pairs import compute_pairwise_dot_products, build_tiled_pairs
from pingtrail.operators.prepare import DEVICE_DAY, is_identified
from pingtrail.operators.skew import broadcast_if_small, join_lookup, join_to_pings
from pingtrail.sources.parquet_tables import CODEC
from pingtrail.sources.scratch import materialize

MEETING = ["cvegeo", "obs_date", "bin"]
CONTACT = ["home1", "home2", "contact"]

# With at least this many homes in a bin and tract, matrix multiplication is cheaper than enumerating pairs.
CROWDED_HOMES = 64


@dataclass(frozen=True)
class ContactRules:
    """Configuration for measuring co-presence.

    The defaults match the historical series: they count pings, so a device that reports twice is in contact with
    itself, and the 287 bins exclude the last five minutes of the 24-hour window.
    """

    min_residents: int = 50
    bin_seconds: int = 300
    bins: int = 287
    count_devices: bool = False


BY_PINGS = ContactRules()
BY_DEVICES = ContactRules(bins=288, count_devices=True)


def filter_eligible_homes(
    homes: DataFrame, min_residents: int = BY_PINGS.min_residents
) -> DataFrame:
    """Filter daily homes (``obs_date, caid, cvegeo``) to tracts with at least ``min_residents`` devices."""
    homes = materialize(homes.filter(F.col("cvegeo").isNotNull()), CODEC)
    eligible_tracts = (
        homes.groupBy("obs_date", "cvegeo")
        .count()
        .filter(F.col("count") >= min_residents)
        .drop("count")
    )
    return join_lookup(
        homes, materialize(eligible_tracts), ["obs_date", "cvegeo"], "left_semi"
    ).select(homes.columns)


def get_resident_pings(pings: DataFrame, residents: DataFrame) -> DataFrame:
    """Return the pings of ``residents`` as ``obs_date, caid, utc_timestamp, cvegeo, home``."""
    identified = pings.filter(is_identified()).select(
        *DEVICE_DAY, "utc_timestamp", "cvegeo"
    )
    with_home = join_to_pings(
        identified,
        residents.select(*DEVICE_DAY, F.col("cvegeo").alias("home")),
        DEVICE_DAY,
    )
    return with_home.select("obs_date", "caid", "utc_timestamp", "cvegeo", "home")


def drop_singleton_cells(cells: DataFrame) -> DataFrame:
    """Add ``numhome``, the home count per bin and tract, and drop cells where both it and ``numdev`` are 1."""
    with_home_count = cells.withColumn(
        "numhome", F.count("*").over(Window.partitionBy(*MEETING))
    )
    return with_home_count.filter((F.col("numdev") > 1) | (F.col("numhome") > 1))


def build_copresence_cells(
    pings: DataFrame,
    residents: DataFrame,
    rules: ContactRules = BY_PINGS,
    first_ts: str | None = None,
) -> DataFrame:
    """Aggregate resident pings into co-presence cells: ``obs_date, bin, cvegeo, home, numdev, numhome``.

    Each date's bins start at the earliest resident ping, located or not, rather than at midnight. Finding it needs
    an extra scan, unless ``first_ts`` names a column of ``residents`` holding each device's earliest timestamp.
    """
    resident_pings = get_resident_pings(pings, residents)
    if first_ts:
        daily_starts = residents.groupBy("obs_date").agg(F.min(first_ts).alias("start"))
    else:
        resident_pings = materialize(
            resident_pings if rules.count_devices else resident_pings.drop("caid"),
            CODEC,
        )
        daily_starts = resident_pings.groupBy("obs_date").agg(
            F.min("utc_timestamp").alias("start")
        )
    elapsed = F.col("utc_timestamp") - F.col("start")
    in_range = resident_pings.join(F.broadcast(daily_starts), "obs_date").filter(
        elapsed < rules.bins * rules.bin_seconds
    )
    cells = in_range.groupBy(
        "obs_date",
        (elapsed / rules.bin_seconds).cast("int").alias("bin"),
        "cvegeo",
        "home",
    )
    count_expr = F.count_distinct("caid") if rules.count_devices else F.count("*")
    return drop_singleton_cells(cells.agg(count_expr.alias("numdev")))


def build_first_ping_cells(
    pings: DataFrame, rules: ContactRules = BY_PINGS
) -> DataFrame:
    """Build co-presence cells from inferred first-ping homes, without reading stored home files."""
    return build_copresence_cells(
        pings,
        filter_eligible_homes(infer_first_ping_homes(pings), rules.min_residents),
        rules,
        "first_ts",
    )


def _drop_null_tracts(cells: DataFrame) -> DataFrame:
    return cells.filter(F.col("cvegeo").isNotNull())


def build_contact_pairs(cells: DataFrame) -> DataFrame:
    """Return the co-present home pairs, ``home1 >= home2``, for each bin and tract (``contact``).

    ``count`` is the product of the two ``numdev`` values, or ``numdev`` squared for a self-pair.
    """
    pairs = build_tiled_pairs(
        _drop_null_tracts(cells),
        MEETING,
        ["home", "numdev"],
        together=["cvegeo", "obs_date"],
        size="numhome",
    )
    return pairs.select(
        "obs_date",
        "bin",
        F.col("first.home").alias("home1"),
        F.col("second.home").alias("home2"),
        F.col("cvegeo").alias("contact"),
        (F.col("first.numdev") * F.col("second.numdev")).alias("count"),
    )


def aggregate_daily_contacts(cells: DataFrame) -> DataFrame:
    """Sum contact pair counts over each date's bins: ``obs_date, home1, home2, contact, count``."""
    cells = materialize(_drop_null_tracts(cells))
    is_crowded = F.col("numhome") >= CROWDED_HOMES
    weights = build_contact_pairs(cells.filter(~is_crowded)).drop("bin")
    if not cells.filter(is_crowded).isEmpty():
        products = compute_pairwise_dot_products(
            cells.filter(is_crowded), ["cvegeo", "obs_date"], "home", "bin", "numdev"
        )
        weights = weights.unionByName(
            products.toDF("contact", "obs_date", "home1", "home2", "count")
        )
    return weights.groupBy("obs_date", *CONTACT).agg(F.sum("count").alias("count"))


def contact_network(
    pings: DataFrame, homes: DataFrame, rules: ContactRules = BY_PINGS
) -> DataFrame:
    """Compute daily contacts among residents of home tracts with at least ``rules.min_residents`` devices."""
    return aggregate_daily_contacts(
        build_copresence_cells(
            pings, filter_eligible_homes(homes, rules.min_residents), rules
        )
    )


def build_home_links(cells: DataFrame) -> DataFrame:
    """Return the distinct edges, ``src < dst``, between homes that are in contact in any tract on any date."""
    pairs = aggregate_daily_contacts(cells.filter(F.col("numhome") > 1)).filter(
        F.col("home1") > F.col("home2")
    )
    return pairs.select(
        F.col("home2").alias("src"), F.col("home1").alias("dst")
    ).distinct()


def contacts_to_totals(contacts: DataFrame) -> DataFrame:
    """Convert daily ``contacts`` to the cumulative totals schema, with each row covering one day."""
    return contacts.select(
        *CONTACT,
        "count",
        F.lit(1).alias("num_days"),
        F.col("obs_date").alias("last_date"),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge totals for disjoint dates into cumulative ``count, num_days, last_date`` per home pair and tract."""
    return totals.groupBy(*CONTACT).agg(
        F.sum("count").alias("count"),
        F.sum("num_days").alias("num_days"),
        F.max("last_date").alias("last_date"),
    )


def _contact_aggregates() -> list[Column]:
    """Return aggregates for total ``numdev`` (``heads``) and the weight of cross-home (``mixed``) and ``all`` pairs."""
    total = F.sum("numdev")
    sum_of_squares = F.sum(F.col("numdev") * F.col("numdev"))
    mixed_weight = F.shiftright(total * total - sum_of_squares, 1)
    return [
        total.alias("heads"),
        mixed_weight.alias("mixed"),
        (mixed_weight + sum_of_squares).alias("all"),
    ]


def find_hotspots(cells: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``count`` tracts per date, ranked by contact weight between residents of different homes."""
    bin_weights = _drop_null_tracts(cells).groupBy(*MEETING).agg(*_contact_aggregates())
    tract_weights = bin_weights.groupBy(
        "obs_date", F.col("cvegeo").alias("contact")
    ).agg(F.sum("mixed").alias("mixed_weight"), F.sum("all").alias("total_weight"))
    rank_window = Window.partitionBy("obs_date").orderBy(
        F.desc("mixed_weight"), F.desc("total_weight"), "contact"
    )
    ranked = tract_weights.withColumn(
        "spot_rank", F.row_number().over(rank_window)
    ).filter(F.col("spot_rank") <= count)
    return ranked.select(
        "obs_date", "spot_rank", "contact", "mixed_weight", "total_weight"
    )


def compute_cluster_mixing(cells: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute the daily contact ``weight`` and ``share`` for each pair of home clusters, ``cluster1 >= cluster2``.

    A home with several labels is assigned the smallest. Unlabelled homes are excluded.
    """
    labelled = clusters.filter(F.col("cluster_label").isNotNull())
    labels = labelled.groupBy(F.col("cvegeo").alias("home")).agg(
        F.min("cluster_label").alias("cluster")
    )
    cluster_cells = (
        _drop_null_tracts(cells)
        .join(broadcast_if_small(labels), "home")
        .groupBy(*MEETING, "cluster")
        .agg(*_contact_aggregates())
    )
    is_same_cluster = F.col("first.cluster") == F.col("second.cluster")
    weight = F.when(is_same_cluster, F.col("first.all")).otherwise(
        F.col("first.heads") * F.col("second.heads")
    )
    grouped_pairs = build_tiled_pairs(
        cluster_cells, MEETING, ["cluster", "heads", "all"]
    ).groupBy(
        "obs_date",
        F.col("first.cluster").alias("cluster1"),
        F.col("second.cluster").alias("cluster2"),
    )
    return grouped_pairs.agg(F.sum(weight).alias("weight")).withColumn(
        "share", share_of_group_total("weight", "obs_date")
    )
