"""Edge-case rows for every table. All values, including the malformed ids and codes, are synthetic test data."""

import random
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import midnight_epoch

TABLES = [
    "pings",
    "late_pings",
    "zone_allowlist",
    "zone_clusters",
    "municipalities",
    "home_survey",
]

IDS = [
    None,
    "",
    " ",
    " padded ",
    "007",
    "null",
    'qu"ote',
    "com,ma",
    "two\nlines",
    "c\r\nr",
    "back\\",
    "#1",
    "ñ",
    "😀",
]
STATES = [None, "", "7", "07", "07 ", "07\n", "21", "٢١"]
MUNICIPALITIES = [None, "", "4", "004", "0045", "005", "0_4"]
TRACTS = [
    None,
    "",
    " ",
    "0700470011093",
    "700470011093",
    "070047001109a",
    '07,"004',
    "0700470011093\n",
    "ｚ",
    "😀",
]
# A year boundary, a leap day, a regular day and the start of daylight saving time in Mexico City.
DATES = [
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2020, 2, 29),
    date(2020, 3, 19),
    date(2020, 4, 5),
]
# Offsets from midnight in seconds: the boundaries of every time window, plus values outside the day.
SECONDS = [
    -90000,
    -1,
    0,
    1,
    299,
    300,
    1800,
    3601,
    17999,
    18000,
    21600,
    28799,
    28800,
    46800,
    86100,
    86399,
    86400,
]


def _random_ping(choice):
    obs_date = choice(DATES)
    return {
        "caid": choice(IDS),
        "utc_timestamp": choice(
            [None, -7, *(midnight_epoch(obs_date) + offset for offset in SECONDS)]
        ),
        "cve_ent": choice(STATES),
        "cve_mun": choice(MUNICIPALITIES),
        "cvegeo": choice(TRACTS),
        "obs_date": obs_date,
    }


def _generate_edge_case_rows():
    choice = random.Random(1).choice
    timestamps = [datetime(2020, 3, day, tzinfo=timezone.utc) for day in (20, 27, 28)]
    pings = [_random_ping(choice) for _ in range(1500)]
    return {
        "pings": pings + pings[::3],
        "late_pings": [
            {
                "batch_id": choice([1, 2]),
                "received_at": choice(timestamps),
                **_random_ping(choice),
            }
            for _ in range(600)
        ],
        "zone_allowlist": [
            {"cvegeo": tract, "remark": choice(IDS)} for tract in TRACTS[:8] * 2
        ],
        "zone_clusters": [
            {"cvegeo": tract, "cluster_label": choice([None, "", "10", "9"])}
            for tract in TRACTS * 3
        ],
        "municipalities": [
            {"cve_mun_full": "7004", "population": -5, "x_km": 0.0, "y_km": 0.0},
            {"cve_mun_full": "7005", "population": 10, "x_km": 0.0, "y_km": 0.0},
            {"cve_mun_full": "7000", "population": 20, "x_km": 0.0, "y_km": 0.0},
            {"cve_mun_full": "004", "population": 30, "x_km": 1.0, "y_km": None},
        ],
        "home_survey": [
            {
                "response_id": -i,
                "caid": choice(IDS),
                "answered_at": choice(timestamps),
                "declared_mun": declared_mun,
            }
            for i, declared_mun in enumerate([None, "7004"] * 10, 1)
        ],
    }


def write_with_edge_case_rows(source_dir, target_dir):
    """Copy the Parquet tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    for table_name, rows in _generate_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, target_dir / f"{table_name}.parquet")
