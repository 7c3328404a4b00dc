"""DuckDB subqueries shared by the reports' SQL statements.

They use the most direct formulation, with self-joins and windows over entire trajectories, so that they serve as
an independent check on the Spark operators.
"""

VALID_PINGS = (
    "(SELECT * FROM pings WHERE caid IS NOT NULL AND utc_timestamp IS NOT NULL)"
)
STUDY_AREA_PINGS = (
    f"(SELECT * FROM {VALID_PINGS} WHERE cvegeo IN (SELECT cvegeo FROM zone_allowlist))"
)
PINGS_WITH_LATE = """(
    SELECT * FROM (FROM pings UNION ALL BY NAME FROM late_pings) WHERE caid IS NOT NULL AND utc_timestamp IS NOT NULL
)"""

FULL_KEY = "cve_ent || lpad(cve_mun, 3, '0')"
UNDERSCORE_KEY = "cve_ent || '_' || cve_mun"
SECOND_OF_DAY = "(utc_timestamp - (obs_date - DATE '1970-01-01') * 86400)"
MONTH = "strftime(obs_date, '%Y-%m')"
DATE_PARTS = "strftime(obs_date, '%Y') AS year, strftime(obs_date, '%m') AS month, strftime(obs_date, '%d') AS day"
TIME_BIN = "CAST(floor(utc_timestamp / 300) AS BIGINT) * 300"
CENTRES = "(SELECT *, cve_mun_full AS place FROM municipalities WHERE x_km IS NOT NULL AND y_km IS NOT NULL)"


def pings_with_place(place_expr: str, pings: str = VALID_PINGS) -> str:
    """Return SQL that adds a nullable ``place`` column to the pings."""
    return f"(SELECT *, {place_expr} AS place FROM {pings})"


def pings_with_known_place(place_expr: str, pings: str = VALID_PINGS) -> str:
    """Return SQL for the pings with a non-null ``place``."""
    return (
        f"(SELECT * FROM {pings_with_place(place_expr, pings)} WHERE place IS NOT NULL)"
    )


def first_homes(pings: str) -> str:
    """Return SQL for the place (as ``home``) and timestamp of each device's first ping per date."""
    return f"""(
        SELECT obs_date, caid, place AS home, utc_timestamp AS first_ts FROM {pings}
        QUALIFY row_number() OVER (PARTITION BY obs_date, caid ORDER BY utc_timestamp, place NULLS LAST) = 1
    )"""


def numbered_pings(pings: str) -> str:
    """Return SQL that adds a chronological row number ``n`` per device and date."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY obs_date, caid ORDER BY utc_timestamp, place) AS n FROM {pings}
    )"""


def consecutive_ping_pairs(pings: str) -> str:
    """Return SQL for all pairs of consecutive pings per device and date."""
    return f"""(
        WITH track AS MATERIALIZED {numbered_pings(pings)}
        SELECT a.obs_date, a.caid, a.n, a.place AS origen, b.place AS destino, a.cve_ent AS from_state,
               b.cve_ent AS to_state, a.utc_timestamp AS left_ts, b.utc_timestamp AS arrived_ts
        FROM track a JOIN track b ON a.obs_date = b.obs_date AND a.caid = b.caid AND a.n + 1 = b.n
    )"""


def moves(pings: str) -> str:
    """Return SQL for consecutive ping pairs whose origin and destination differ."""
    return f"(SELECT * FROM {consecutive_ping_pairs(pings)} WHERE origen <> destino)"


def dwell(pings: str, night_filter: str) -> str:
    """Return SQL for dwell ``seconds`` per device, date and place, using pings that match ``night_filter``."""
    return f"""(
        SELECT obs_date, caid, origen AS place, CAST(sum(arrived_ts - left_ts) AS BIGINT) AS seconds
        FROM {consecutive_ping_pairs(f"(SELECT * FROM {pings} WHERE {night_filter})")} WHERE origen = destino GROUP BY ALL
    )"""


def before_hour(hour: int) -> str:
    """Return a SQL predicate for pings from midnight up to, but excluding, ``hour`` UTC."""
    return f"{SECOND_OF_DAY} BETWEEN 0 AND {hour * 3600 - 1}"


def night_homes(pings: str, night_filter: str) -> str:
    """Return SQL for each device's daily ``home``: the place with the longest nighttime dwell."""
    return f"""(
        SELECT obs_date, caid, first(place ORDER BY seconds DESC, place) AS home
        FROM {dwell(pings, night_filter)} GROUP BY ALL
    )"""


def hybrid_homes(pings: str, night_filter: str = before_hour(5)) -> str:
    """Return SQL for the nighttime ``home``, falling back to the first-ping home."""
    return f"""(
        SELECT obs_date, caid, coalesce(n.home, f.home) AS home, n.home IS NOT NULL AS by_night, first_ts
        FROM {first_homes(pings)} f LEFT JOIN {night_homes(pings, night_filter)} n USING (obs_date, caid)
    )"""


def home_counts(homes: str, home_alias: str = "cve_mun_full") -> str:
    """Return SQL that counts distinct devices per date and home."""
    return f"SELECT obs_date, home AS {home_alias}, count(DISTINCT caid) AS num_dispositivos FROM {homes} GROUP BY ALL"


def daily_edges(pings: str) -> str:
    """Return SQL that counts moves per date, origin and destination."""
    return f"SELECT obs_date, origen, destino, count(*) AS peso FROM {moves(pings)} GROUP BY ALL"


def residents(pings: str = VALID_PINGS) -> str:
    """Return SQL for each device's daily home tract, keeping tracts with at least 50 resident devices."""
    return f"""(
        SELECT obs_date, caid, home FROM {first_homes(pings_with_place("cvegeo", pings))} WHERE home IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY obs_date, home) >= 50
    )"""


def presence_cells(
    pings: str = VALID_PINGS, bins: int = 287, counted: str = "*"
) -> str:
    """Return SQL for the resident presence count ``n`` per date, five-minute bin, tract and home."""
    return f"""(
        SELECT obs_date, bin, cvegeo, home, count({counted}) AS n
        FROM (
            SELECT *, (utc_timestamp - min(utc_timestamp) OVER (PARTITION BY obs_date)) // 300 AS bin
            FROM {pings} JOIN {residents(pings)} USING (obs_date, caid)
        ) WHERE bin < {bins} GROUP BY ALL
    )"""


def copresence_pairs(presence: str) -> str:
    """Return SQL for weighted home pairs per time bin and tract."""
    return f"""(
        WITH busy AS MATERIALIZED (FROM {presence} QUALIFY sum(n) OVER (PARTITION BY obs_date, bin, cvegeo) >= 2)
        SELECT obs_date, bin, a.home AS home1, b.home AS home2, cvegeo AS contact, a.n * b.n AS weight
        FROM busy a JOIN busy b USING (obs_date, bin, cvegeo) WHERE a.home >= b.home
    )"""


def contacts(presence: str) -> str:
    """Return SQL for the daily contact network."""
    return f"""
        SELECT obs_date, home1, home2, contact, CAST(sum(weight) AS BIGINT) AS count
        FROM {copresence_pairs(presence)} GROUP BY ALL"""


MUNICIPALITY_PINGS = pings_with_known_place(FULL_KEY)
UNDERSCORE_KEY_PINGS = pings_with_known_place(UNDERSCORE_KEY)
TRACT_PINGS = pings_with_known_place("cvegeo")
TRACT_HOMES = first_homes(pings_with_place("cvegeo"))
TRACT_LINKS = f"""(
    SELECT least(origen, destino) AS a, greatest(origen, destino) AS b, count(DISTINCT caid) AS weight
    FROM {moves(TRACT_PINGS)} GROUP BY ALL
)"""
