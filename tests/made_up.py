"""Builders for small test tables. All names, values and malformed messages are synthetic."""

import json
import math
from datetime import datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattshed.schema import MEASURES, SOURCE_SCHEMA

NAN, INF = math.nan, math.inf
START = datetime(2024, 3, 10)

_ID = pa.int64()
_INT = pa.int32()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_TABLE_SCHEMAS = {
    "source_lines": {"line_id": _ID, "line_text": _TEXT},
    "energy_panel": to_arrow_schema(SOURCE_SCHEMA),
    "topic_messages": {
        "message_id": _ID,
        "message_bytes": pa.binary(),
        "broker_time": _TIME,
    },
    "silver_readings": {
        **{
            "reading_id": _ID,
            "event_timestamp": _TEXT,
            "user_id": _INT,
            "event_type": _TEXT,
            "related_id": _INT,
        },
        **{
            "country": _TEXT,
            "year": _INT,
            **dict.fromkeys(MEASURES, _REAL),
            "ingestion_time": _TIME,
        },
    },
    "holdout_predictions": {
        "reading_id": _ID,
        "model_name": _TEXT,
        "label": _REAL,
        "prediction": _REAL,
    },
    "model_scores": {
        **{
            "run_id": _ID,
            "comparison_id": _ID,
            "experiment": _TEXT,
            "model_name": _TEXT,
            "started_at": _TIME,
        },
        **dict.fromkeys(("rmse", "mae", "r2"), _REAL),
    },
    "dashboard_selections": {
        "selection_id": _ID,
        "year_from": _INT,
        "year_to": _INT,
        "countries": pa.list_(_TEXT),
    },
}

DEFAULT_MEASURES = dict(
    zip(MEASURES, (10.0, 1000.0, 4.0, 1.5, 100.0, 25.0, 50.0, 400.0), strict=True)
)

COUNTRY_NAMES = [
    *(
        "Turkey",
        "Germany",
        "United States",
        "turkey",
        " Germany ",
        "0",
        "",
        "NaN",
        "null",
        "#1",
        "back\\slash",
    ),
    *(
        'Port "Quoted", East',
        "two\nlines",
        "cr\rlf\r\n",
        "S\u00e3o",
        "Sa\u0303o",
        "\uff21",
        "\U0001f30d",
        "\tx",
    ),
]


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write every input table as Parquet from dict or tuple rows. Omitted tables are written empty."""
    for name, fields in _TABLE_SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_reading(reading_id: int, **overrides) -> dict:
    """Build a silver row from realistic defaults and optional field overrides."""
    metadata = {
        "event_timestamp": str(START),
        "user_id": 1000,
        "event_type": "emissions_log",
        "related_id": 100,
    }
    row = {
        "reading_id": reading_id,
        **metadata,
        "country": "Turkey",
        "year": 2000,
        **DEFAULT_MEASURES,
    }
    return {**row, "ingestion_time": START, **overrides}


def make_event_json(
    related_id=100, sent=str(START), event_type="emissions_log", user_id=1000, **data
) -> str:
    """Serialize an event to JSON as a Python producer would, with unquoted NaN and Infinity."""
    metadata = {
        "timestamp": sent,
        "user_id": user_id,
        "event_type": event_type,
        "related_id": related_id,
    }
    return json.dumps(
        {
            **metadata,
            "data": {"country": "Turkey", "year": 2000, **DEFAULT_MEASURES, **data},
        }
    )


def make_messages(
    payloads: list, first_id: int = 1, start: datetime = START, minutes_apart: float = 5
) -> list[tuple]:
    """Build topic rows from string or bytes payloads, with increasing IDs and timestamps."""
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return [
        (first_id + index, content, start + timedelta(minutes=index * minutes_apart))
        for index, content in enumerate(encoded)
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Build a few dozen rows per table covering nulls, duplicates, ties, non-finite numbers and special characters."""
    return {
        "source_lines": list(enumerate(_make_edge_case_lines())),
        "energy_panel": _make_edge_case_panel(),
        "topic_messages": make_messages(_make_edge_case_messages())[::-1],
        "silver_readings": _make_edge_case_readings(),
        "holdout_predictions": _make_edge_case_predictions(),
        "model_scores": _make_edge_case_runs(),
        "dashboard_selections": _make_edge_case_selections(),
    }


def _make_edge_case_lines() -> list[str | None]:
    header = ",".join(SOURCE_SCHEMA.names)
    valid_line = "Turkey,2000,TR,10,1000,4,1.5,100,25,50,400,1,2,3,4,fine"
    return [
        *(
            header,
            valid_line,
            valid_line,
            None,
            "",
            "   ",
            header,
            valid_line + ",",
            valid_line + ",x,y",
            "country,year",
            "Solo",
            ",",
        ),
        '"country","year",x',
        '"Port ""Quoted"", East",2001.9,"",n/a,"1,234.5", 2.5e3 ,-,inf,NaN,+7,.5,5.,1d,0x1p3,1e999," a,b "',
        " Padded ,-0.9,9223372036854775808,9223372036854775807",
        "NaN,2002",
        "#1,3000000000,back\\slash\\,1",
        '\U0001f30d,2019/20,"""",1,2,3,4,0,6,7,8',
        ",2003" + "," * 14 + '"' + "long, " * 5000 + '"',
    ]


def _make_edge_case_panel() -> list[dict]:
    base_row = {"country": "Turkey", "year": 2000, **DEFAULT_MEASURES}
    return [
        *(
            base_row,
            base_row,
            {},
            {**base_row, "year": None},
            {**base_row, "country": None},
        ),
        {**base_row, "gdp": INF, "population": 11.0, "carbon_intensity_elec": NAN},
        {
            **base_row,
            "country": "Panel only",
            "gdp": NAN,
            "population": 0.0,
            "electricity_generation": -INF,
        },
        *(
            {
                **base_row,
                "country": name,
                "year": 2004,
                "remark": name,
                "gdp": 0.1 + 0.2,
            }
            for name in COUNTRY_NAMES
        ),
    ]


def _make_edge_case_messages() -> list[str | None]:
    valid_json = make_event_json()
    timestamps = (
        "",
        "not set",
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10T00:00:00",
        "2024-03-10",
    )
    return [
        *(
            valid_json,
            valid_json,
            make_event_json(gdp=5.0),
            None,
            "",
            " ",
            "plain text",
            "null",
            "[1, 2]",
            f"[{valid_json}]",
            "{}",
        ),
        *(
            valid_json[:-1],
            valid_json[:150],
            valid_json + " and more",
            valid_json + valid_json,
            valid_json.replace('"', "'"),
        ),
        *(
            '{"data": null}',
            '{"data": "withheld", "user_id": 7}',
            '{"data": [{"country": "X"}]}',
            '{"data": {}}',
        ),
        json.dumps({"data": json.dumps({"country": "X", "year": 2000})}),
        json.dumps(
            json.loads(make_event_json(101, country="Germany", gdp=NAN)),
            indent=2,
            sort_keys=True,
        ),
        *(
            make_event_json(related_id)
            for related_id in (None, None, "417", 417.0, 2**31, -5, 0, NAN)
        ),
        *(
            make_event_json(102, event_type=kind, user_id="x")
            for kind in (None, NAN, "NaN", '"NaN"', 7, True, "a NaN")
        ),
        *(
            make_event_json(103, sent=sent_at)
            for sent_at in (
                *timestamps,
                None,
                5,
                INF,
                "2024-03-10 02:30:00.5",
                "2030-01-01 00:00:00",
            )
        ),
        *(
            make_event_json(country=country, coal_electricity=1.5)
            for country in (*COUNTRY_NAMES, None, NAN, "-Infinity", 0, '"NaN"')
        ),
        *(
            make_event_json(year=year)
            for year in (
                None,
                NAN,
                "n/a",
                "2001",
                2002.9,
                -0.5,
                1e10,
                "2e3",
                True,
                [2000],
            )
        ),
        *(
            make_event_json(200 + n, gdp=gdp)
            for n, gdp in enumerate(
                (NAN, -INF, "NaN", "n/a", "12.5", "1d", {"v": 1}, None)
            )
        ),
        make_event_json(
            104,
            energy_per_gdp=NAN,
            electricity_generation=0,
            GDP=1.0,
            wind_electricity=2.0,
        ),
        make_event_json(
            105,
            wind_electricity=NAN,
            solar_electricity=0,
            remark='says "NaN", Infinity',
        ),
    ]


def _make_edge_case_readings() -> list[dict]:
    later_time = START + timedelta(hours=2, minutes=30, microseconds=1)
    row_overrides = [
        *(
            {},
            {},
            {"carbon_intensity_elec": 410.0},
            {"related_id": 0},
            {"year": 0},
            {"energy_per_gdp": None},
        ),
        *(
            [dict.fromkeys(("event_timestamp", "user_id", "event_type", "related_id"))]
            * 2
        ),
        *(
            {"year": 2001, "event_timestamp": sent_at}
            for sent_at in ("", "2024-03-10 02:30:00.25", "2024-13-01 00:00:00")
        ),
        *(
            {"year": 2002, name: value}
            for name in MEASURES
            for value in (NAN, -INF, 0.0, -3.0)
        ),
        {"year": 2003, "ingestion_time": later_time, "renewables_electricity": 150.0},
        {"year": 2003, "carbon_intensity_elec": 1.0, "event_type": ""},
        *(
            {"country": "Flat", "year": year, "carbon_intensity_elec": 0.1}
            for year in (1989, 1990, 1994, 2020, 2021)
        ),
        {
            "country": "Germany",
            "year": 2010,
            "ingestion_time": datetime(2024, 6, 1),
            "fossil_electricity": 7.0,
        },
        *({"country": name, "year": 2004, "gdp": 0.0} for name in COUNTRY_NAMES),
    ]
    return [
        make_reading(7 * index - 14, **overrides)
        for index, overrides in enumerate(row_overrides)
    ]


def _make_edge_case_predictions() -> list[tuple]:
    errors = cycle((-30.0, 30.0, 0.5))
    return [
        *(
            (7 * index, "Tree", float(index % 4 * 25), index % 4 * 25 + next(errors))
            for index in range(40)
        ),
        *([(0, "Tree", 0.0, -30.0)] * 3),
        *(
            (5, "Tree", 900.0, 1.0),
            (0, "Tree", None, 1.0),
            (0, "Tree", 1.0, NAN),
            (0, "Tree", INF, 1.0),
        ),
        *(
            (0, "tree", 0.1, 3.0),
            (7, "tree", 0.1, 3.0),
            (14, "tree", 0.1, 3.0),
            (0, "Broken", 1.0, None),
        ),
    ]


def _make_edge_case_runs() -> list[tuple]:
    scores = {
        1: [
            (2.0, 1.0, NAN),
            (2.0, 1.0, 0.5),
            (2.0, None, 0.5),
            (None, None, None),
            (INF, 1.0, INF),
        ],
        2: [(3.0, 2.0, -INF), (None, None, None)],
        3: [(None, 2.0, -0.25)],
    }
    runs = [
        (
            10 * comparison + index,
            comparison,
            "trial" if comparison < 3 else "Trial",
            f"m{index % 3}",
            START,
            *metrics,
        )
        for comparison, results in scores.items()
        for index, metrics in enumerate(results)
    ]
    return runs + runs[1::2]


def _make_edge_case_selections() -> list[tuple]:
    country_lists = (
        None,
        [],
        [None],
        ["Turkey", "Turkey", None],
        ["Flat", "Nowhere", "", "turkey"],
    )
    year_ranges = (
        (None, None),
        (1990, 2002),
        (2001, None),
        (None, 0),
        (2004, 2000),
        (1991, 1993),
    )
    selections = (
        (*years, countries) for years in year_ranges for countries in country_lists
    )
    return [(index, *selection) for index, selection in enumerate(selections)]
