"""Origin-destination (OD) reports on device movement between municipalities and between tracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingtrail.functions.zones import MUNICIPALITY, TRACT, UNDERSCORE_MUNICIPALITY
from pingtrail.operators import travel
from pingtrail.operators.homes import infer_first_ping_homes
from pingtrail.operators.tracks import moves, numbered_moves
from pingtrail.plans.backfill import with_run_number
from pingtrail.plans.travel import (
    OD_EDGES,
    backfill_od,
    build_od_matrix,
    measure_nodes,
    prepare_animation,
    release_od,
)
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import DataFolder, Dataset
from pingtrail.sources.days import Days
from pingtrail.sources.scratch import scratch_path

# The full date range of the OD backfill, and the subset completed by its first run.
SERIES = Days.between("2020-03-01", "2022-03-31")
FIRST_RUN = Days.month("2020-03")


def od_matrix(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the daily directed network of moves between municipalities, as published in the daily edge files."""
    return build_od_matrix(
        spark, Dataset(spark, data_dir).location(), scratch_path(spark, "od")
    )


OD_MATRIX_SQL = sql.daily_edges(sql.UNDERSCORE_KEY_PINGS)


def od_matrix_bare(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the daily network on municipality codes without a state prefix, to match the legacy series."""
    return build_od_matrix(
        spark,
        Dataset(spark, data_dir).location(),
        scratch_path(spark, "od"),
        bare_codes=True,
    )


OD_MATRIX_BARE_SQL = sql.daily_edges(sql.pings_with_known_place("cve_mun"))


def backfill_od_matrix(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Backfill two years of edge files in three runs: the first month, the remaining dates, and a no-op rerun."""
    ping_location = Dataset(spark, data_dir).day_folders()
    output_path = scratch_path(spark, "od")
    runs = [
        backfill_od(spark, ping_location, output_path, days)
        for days in (FIRST_RUN, SERIES, SERIES)
    ]
    return with_run_number(OD_EDGES.read(spark, output_path), runs)


BACKFILL_OD_MATRIX_SQL = f"""
    SELECT *, if(obs_date <= DATE '2020-03-31', 1, 2) AS run FROM ({OD_MATRIX_SQL})
    WHERE obs_date BETWEEN DATE '2020-03-01' AND DATE '2022-03-31'"""


def _write_edge_files(spark: SparkSession, data_dir: DataFolder) -> str:
    output_path = scratch_path(spark, "od")
    build_od_matrix(spark, Dataset(spark, data_dir).location(), output_path)
    return output_path


def node_metrics(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compute each municipality's daily in- and out-degree and strength from the daily edge files."""
    return measure_nodes(
        spark, _write_edge_files(spark, data_dir), scratch_path(spark, "metrics")
    )


NODE_METRICS_SQL = f"""
    WITH moves AS {sql.moves(sql.UNDERSCORE_KEY_PINGS)}
    SELECT obs_date, cve_mun, coalesce(i.degree, 0) AS grado_entrante, coalesce(o.degree, 0) AS grado_saliente,
           coalesce(i.strength, 0) AS fuerza_entrante, coalesce(o.strength, 0) AS fuerza_saliente
    FROM (SELECT obs_date, destino, count(DISTINCT origen), count(*) FROM moves GROUP BY ALL)
         i(obs_date, cve_mun, degree, strength)
    FULL JOIN (SELECT obs_date, origen, count(DISTINCT destino), count(*) FROM moves GROUP BY ALL)
         o(obs_date, cve_mun, degree, strength)
    USING (obs_date, cve_mun)"""


def od_frames(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the per-frame edge table for animating the daily network."""
    return prepare_animation(
        spark, _write_edge_files(spark, data_dir), scratch_path(spark, "animation")
    )


OD_FRAMES_SQL = f"""
    SELECT CAST(dense_rank() OVER (ORDER BY obs_date) - 1 AS INTEGER) AS frame, *, peso / 10 AS width
    FROM ({OD_MATRIX_SQL})"""


def od_nodes(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return the animation's fixed node list: every municipality that is an origin or destination on any date."""
    return travel.od_nodes(
        moves(Dataset(spark, data_dir).pings(), UNDERSCORE_MUNICIPALITY)
    )


OD_NODES_SQL = (
    f"SELECT DISTINCT unnest([origen, destino]) AS zone FROM ({OD_MATRIX_SQL})"
)


def od_transitions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each device's moves between municipalities, with sequence numbers and timestamps."""
    return numbered_moves(Dataset(spark, data_dir).pings(), UNDERSCORE_MUNICIPALITY)


OD_TRANSITIONS_SQL = f"""
    SELECT obs_date, caid, row_number() OVER (PARTITION BY obs_date, caid ORDER BY n) AS seq,
           origen, destino, left_ts, arrived_ts
    FROM {sql.moves(sql.UNDERSCORE_KEY_PINGS)}"""


def outflow_vs_baseline(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Compare each municipality's daily outbound moves per device with the same weekday of the baseline week."""
    data = Dataset(spark, data_dir)
    outflow_df = travel.outflow_index(
        travel.zone_outflow(data.pings(), UNDERSCORE_MUNICIPALITY),
        data.study.baseline_week,
    )
    return outflow_df.drop("leavers").withColumnRenamed("zone", "municipio")


OUTFLOW_VS_BASELINE_SQL = f"""
    WITH daily AS (
        SELECT obs_date, place, devices, coalesce(left_by, 0) AS moves_out, moves_out / devices AS rate
        FROM (SELECT obs_date, place, count(DISTINCT caid) AS devices FROM {sql.UNDERSCORE_KEY_PINGS} GROUP BY ALL)
        LEFT JOIN (
            SELECT obs_date, origen AS place, count(*) AS left_by FROM {sql.moves(sql.UNDERSCORE_KEY_PINGS)} GROUP BY ALL
        ) USING (obs_date, place)
    )
    SELECT d.obs_date, d.place AS municipio, d.devices, d.moves_out, d.rate / nullif(b.rate, 0) AS travel_index
    FROM daily d LEFT JOIN (FROM daily WHERE obs_date BETWEEN DATE '2020-03-15' AND DATE '2020-03-21') b
    ON d.place = b.place AND isodow(d.obs_date) = isodow(b.obs_date)"""


def od_population_weighted(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Scale the daily network from the device panel to the population."""
    data = Dataset(spark, data_dir)
    homes_df = infer_first_ping_homes(data.pings(), MUNICIPALITY, skip_unlocated=True)
    return travel.population_weighted(
        moves(data.pings(), MUNICIPALITY), homes_df, data.table("municipalities")
    )


OD_POPULATION_WEIGHTED_SQL = f"""
    SELECT obs_date, origen, destino, count(*) AS peso, sum(weight) AS trips
    FROM {sql.moves(sql.MUNICIPALITY_PINGS)} JOIN (
        SELECT obs_date, caid, if(population > 0, population, 0) / count(*) OVER (PARTITION BY obs_date, home) AS weight
        FROM {sql.first_homes(sql.MUNICIPALITY_PINGS)} LEFT JOIN municipalities ON home = cve_mun_full
    ) USING (obs_date, caid) GROUP BY ALL"""


def od_state_rollup(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Count moves and distinct devices per state pair, with daily and overall subtotals."""
    return travel.state_rollup(moves(Dataset(spark, data_dir).pings(), MUNICIPALITY))


OD_STATE_ROLLUP_SQL = f"""
    SELECT obs_date, from_state, to_state, count(*) AS moves, count(DISTINCT caid) AS devices
    FROM {sql.moves(sql.MUNICIPALITY_PINGS)}
    GROUP BY GROUPING SETS (
        (obs_date, from_state, to_state), (obs_date, from_state), (obs_date), (from_state, to_state), ()
    ) HAVING count(*) > 0"""


def od_top_destinations(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Return each tract's top five destinations per month."""
    return travel.top_destinations(moves(Dataset(spark, data_dir).pings(), TRACT))


OD_TOP_DESTINATIONS_SQL = f"""
    SELECT obs_month, origen,
           CAST(row_number() OVER (PARTITION BY obs_month, origen ORDER BY peso DESC, destino) AS INTEGER) AS dest_rank,
           destino, peso, peso / sum(peso) OVER (PARTITION BY obs_month, origen) AS share
    FROM (
        SELECT {sql.MONTH} AS obs_month, origen, destino, count(*) AS peso FROM {sql.moves(sql.TRACT_PINGS)} GROUP BY ALL
    ) QUALIFY dest_rank <= 5"""


def od_network_summary(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Summarize the size, density, reciprocity and day-to-day edge turnover of the municipal network."""
    return travel.network_summary(
        travel.od_matrix(
            moves(Dataset(spark, data_dir).pings(), UNDERSCORE_MUNICIPALITY)
        )
    )


OD_NETWORK_SUMMARY_SQL = f"""
    SELECT obs_date, nodes, len(pairs) AS edges, moves, edges / (nodes * (nodes - 1)) AS density,
           len(list_intersect(pairs, reversed)) / edges AS reciprocity,
           CASE WHEN earlier IS NOT NULL
                THEN len(list_intersect(pairs, earlier)) / len(list_distinct(pairs || earlier)) END AS overlap_previous
    FROM (
        SELECT *, lag(pairs) OVER (ORDER BY obs_date) AS earlier
        FROM (
            SELECT obs_date, len(list_distinct(list(origen) || list(destino))) AS nodes,
                   CAST(sum(peso) AS BIGINT) AS moves,
                   list([origen, destino]) AS pairs, list([destino, origen]) AS reversed
            FROM ({OD_MATRIX_SQL}) GROUP BY obs_date
        )
    )"""


def od_tract_hourly(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the tract-level OD matrix by departure hour, split into weekdays and weekends."""
    return travel.hourly_matrix(moves(Dataset(spark, data_dir).pings(), TRACT))


OD_TRACT_HOURLY_SQL = f"""
    SELECT if(isodow(obs_date) >= 6, 'weekend', 'weekday') AS day_type,
           CAST(hour(make_timestamp(left_ts * 1000000)) AS INTEGER) AS utc_hour,
           origen, destino, count(*) AS peso, count(DISTINCT caid) AS devices
    FROM {sql.moves(sql.TRACT_PINGS)} GROUP BY ALL"""


def od_public_release(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Build the daily flows for public release, requiring at least ten distinct devices per row."""
    return release_od(
        spark, Dataset(spark, data_dir).location(), scratch_path(spark, "release")
    )


OD_PUBLIC_RELEASE_SQL = f"""
    SELECT obs_date, origen, if(travellers >= 10, destino, NULL) AS destino, count(*) AS peso,
           count(DISTINCT caid) AS devices
    FROM (
        SELECT *, count(DISTINCT caid) OVER (PARTITION BY obs_date, origen, destino) AS travellers
        FROM {sql.moves(sql.UNDERSCORE_KEY_PINGS)}
    ) GROUP BY 1, 2, 3 HAVING devices >= 10"""


def frequent_routes(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find intraday three-stop tract routes followed by at least five distinct devices."""
    return travel.frequent_routes(Dataset(spark, data_dir).pings(), TRACT)


FREQUENT_ROUTES_SQL = f"""
    SELECT origen AS stop1, destino AS stop2, stop3, count(DISTINCT caid) AS devices, count(*) AS occurrences
    FROM (SELECT *, lead(destino) OVER (PARTITION BY obs_date, caid ORDER BY n) AS stop3 FROM {sql.moves(sql.TRACT_PINGS)})
    WHERE stop3 IS NOT NULL GROUP BY ALL HAVING devices >= 5"""


def approx_travel_time_quantiles(
    spark: SparkSession, data_dir: DataFolder
) -> DataFrame:
    """Estimate the lower, median and upper travel time quantiles for each pair of municipalities."""
    return travel.travel_time_quantiles(
        moves(Dataset(spark, data_dir).pings(), UNDERSCORE_MUNICIPALITY)
    )


def approx_heavy_corridors(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """Find the tract-to-tract corridors that account for at least 0.1% of all moves."""
    return travel.heavy_corridors(moves(Dataset(spark, data_dir).pings(), TRACT))


APPROX_HEAVY_CORRIDORS_SQL = f"""
    FROM (SELECT origen, destino, count(*) AS peso FROM {sql.moves(sql.TRACT_PINGS)} GROUP BY ALL)
    QUALIFY 1000 * peso >= sum(peso) OVER ()"""
