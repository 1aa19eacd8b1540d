"""Query tests on small synthetic inputs with hand-calculated expected results."""

from datetime import timedelta

import pytest

from tests import made_up
from tests.compare import assert_rows_equal
from tests.made_up import INF, NAN, START, make_event_json, make_messages, make_reading
from wattshed.plans import analysis, dashboard, layers, source, topic


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, made_up.write_tables(tmp_path, **tables)
    )


def make_readings(columns: str, *rows) -> list[dict]:
    """Build silver rows with IDs starting at 1, overriding the defaults for the given columns."""
    aliases = {
        "power": "electricity_generation",
        "intensity": "carbon_intensity_elec",
        "fossil": "fossil_electricity",
    }
    names = [aliases.get(name, name) for name in columns.split()]
    return [
        make_reading(row_id, **dict(zip(names, row, strict=True)))
        for row_id, row in enumerate(rows, start=1)
    ]


def test_revisions_are_added_withdrawn_or_restated(run):
    existing_panel = [
        {
            "country": "A",
            "year": 2000,
            "population": 1.0,
            "gdp": 2.0,
            "energy_per_gdp": 7.0,
        }
    ]
    lines = [(1, "A,2000,,1,3,4,"), (2, "B,2000,,9")]
    assert_rows_equal(
        run(source.source_revisions, energy_panel=existing_panel, source_lines=lines),
        [
            ("A", 2000, "gdp", 2.0, 3.0, "restated"),
            ("A", 2000, "energy_per_capita", None, 4.0, "added"),
            ("A", 2000, "energy_per_gdp", 7.0, None, "withdrawn"),
        ],
    )


def test_gaps_are_interpolated_only_between_reported_values(run):
    gdp_values = [
        (1999, None),
        (2000, 4.0),
        (2000, 10.0),
        (2001, NAN),
        (2003, INF),
        (2004, 0.0),
        (2005, None),
    ]
    gdp_values.append((None, 1.0))
    panel = [{"country": "A", "year": year, "gdp": gdp} for year, gdp in gdp_values]
    panel += [
        {"country": "a", "year": 2002, "gdp": 99.0},
        {"country": None, "year": 2002, "gdp": 1.0},
    ]
    filled_df = run(source.panel_gap_fill, energy_panel=panel * 2)
    assert filled_df.count() == 7 * 8
    assert_rows_equal(
        filled_df.filter("measure = 'gdp'").drop("measure"),
        [
            ("A", 1999, None, "missing", None, None),
            ("A", 2000, 10.0, "reported", None, None),
            ("A", 2001, 7.5, "interpolated", 2000, 2004),
            ("A", 2003, 2.5, "interpolated", 2000, 2004),
            ("A", 2004, 0.0, "reported", None, None),
            ("A", 2005, None, "missing", None, None),
            ("a", 2002, 99.0, "reported", None, None),
        ],
    )


def test_redelivery_delay_is_measured_from_first_delivery(run):
    messages = make_messages(
        [
            make_event_json(1),
            make_event_json(1),
            make_event_json(2),
            make_event_json(1),
        ],
        minutes_apart=30,
    )
    delays = {
        row[0]: row[1:]
        for row in run(topic.redelivery_delays, topic_messages=messages).collect()
    }
    assert (delays[1], delays[60], delays[7 * 24 * 60]) == ((0, 2), (1, 1), (2, 0))


def test_country_name_matching_ignores_case_accents_and_surrounding_whitespace(run):
    variants = ["SAO", "S\u00e3o", " Sao ", "\tSao", "Sao\u00a0", "\u3000Sao\n"]
    rows = make_readings("country", *zip(["Sao", "Sao", "S ao", "Other", *variants]))
    assert_rows_equal(
        run(layers.country_name_variants, silver_readings=rows),
        [(name, 1, "Sao", 2) for name in variants],
    )


def test_intensity_change_decomposes_into_country_and_mix_effects(run):
    rows = make_readings(
        "country year power intensity",
        *(("A", 2000, 50.0, 100.0), ("B", 2000, 50.0, 300.0)),
        *(
            ("A", 2001, 75.0, 100.0),
            ("B", 2001, 25.0, 200.0),
            ("C", 2001, 900.0, 900.0),
        ),
    )
    assert_rows_equal(
        run(analysis.intensity_change_effects, silver_readings=rows),
        [(2001, 2, 200.0, 125.0, -37.5, -37.5)],
    )


def test_csv_type_inference_picks_widest_type(run):
    lines = list(enumerate(["A,2000,,1,n/a", 'B, 2001 ,,2.5e3,"7"', "C"]))
    assert_rows_equal(
        run(source.csv_type_inference, source_lines=lines).filter("position <= 5"),
        [
            (1, "country", 0, 0, 0, 3, "string"),
            (2, "year", 1, 2, 0, 0, "bigint"),
            (3, "area_code", 3, 0, 0, 0, "string"),
            (4, "population", 1, 1, 1, 0, "double"),
            (5, "gdp", 1, 1, 0, 1, "string"),
        ],
    )


def test_zero_filling_missing_values_lowers_mean(run):
    panel = [{"year": 2000, "gdp": gdp} for gdp in (12.0, 0.0, None, NAN)] + [
        {"year": None}
    ]
    assert_rows_equal(
        run(source.source_missing_profile, energy_panel=panel).filter(
            "measure = 'gdp'"
        ),
        [(2000, "gdp", 4, 2, 1, 6.0, 3.0), (None, "gdp", 1, 1, 0, None, 0.0)],
    )


def test_fuel_mix_uses_only_latest_message(run):
    events = [
        make_event_json(country="A", coal_electricity=100, gas_electricity=5),
        make_event_json(country="A", coal_electricity="2.5", solar_electricity=NAN),
        make_event_json(country="B", coal_electricity=1, wind_electricity=0),
    ]
    assert_rows_equal(
        run(topic.bronze_replay_fuel_mix, topic_messages=make_messages(events)),
        [
            (2000, "coal", 2, 3.5),
            (2000, "gas", 0, None),
            (2000, "solar", 0, None),
            (2000, "wind", 1, 0.0),
        ],
    )


def test_payload_field_counts_are_case_sensitive(run):
    events = [
        '{"data": {"gdp": NaN}}',
        '{"data": {"gdp": 0, "GDP": "Infinity"}}',
        '{"data": 1}',
        '{"data": {"cut": 1',
    ]
    second_timestamp = START + timedelta(minutes=5)
    assert_rows_equal(
        run(topic.payload_field_census, topic_messages=make_messages(events)),
        [
            ("gdp", 2, 1, START, second_timestamp, True),
            ("GDP", 1, 1, second_timestamp, second_timestamp, False),
        ],
    )


def test_resend_audit_counts_replays_resends_and_conflicts(run):
    rows = make_readings(
        "year related_id intensity",
        (2000, 1, 5.0),
        (2000, 1, 5.0),
        (2000, None, 6.0),
        (2001, 1, 7.0),
        (2001, 2, 0.0),
    )
    assert_rows_equal(
        run(layers.resend_audit, silver_readings=rows), [("Turkey", 5, 2, 4, 1, 2, 1)]
    )


def test_plausibility_checks_return_one_row_per_violation(run):
    overrides = [
        {},
        {"year": 0, "gdp": -1.0},
        {"gdp": -INF},
        {"fossil_electricity": 101.0},
        {"population": 0.0},
    ]
    rows = [
        make_reading(row_id, **override) for row_id, override in enumerate(overrides)
    ]
    assert_rows_equal(
        run(layers.reading_plausibility_checks, silver_readings=rows).select(
            "reading_id", "rule"
        ),
        [
            (1, "filled_key"),
            (1, "negative"),
            (2, "non_finite"),
            (3, "share_above_one"),
            (4, "zero_divisor"),
        ],
    )


def test_yearly_mix_weights_latest_reading_per_country_by_generation(run):
    rows = make_readings(
        "country power intensity",
        ("A", 9.0, 9.0),
        ("A", 100.0, 100.0),
        ("B", 300.0, 500.0),
        ("C", 100.0, 0.0),
    )
    assert_rows_equal(
        run(analysis.yearly_weighted_mix, silver_readings=rows),
        [(2000, 3, 500.0, 0.15, 0.3, 400.0)],
    )


def test_risk_ranking_breaks_ties_by_country_name(run):
    rows = make_readings(
        "country fossil",
        ("C", 99.0),
        ("C", 10.0),
        ("b", 50.0),
        ("Z", 50.0),
        ("None", 0.0),
    )
    assert_rows_equal(
        run(analysis.carbon_risk_ranking, silver_readings=rows),
        [(2000, 1, "Z", 4, 200.0), (2000, 2, "b", 3, 200.0), (2000, 3, "C", 2, 40.0)],
    )


def test_yearly_change_spans_gaps_and_rolling_mean_uses_calendar_years(run):
    rows = make_readings(
        "year intensity", (2000, 100.0), (2001, 0.0), (2004, 60.0), (2005, 90.0)
    )
    assert_rows_equal(
        run(analysis.intensity_yearly_change, silver_readings=rows).drop("country"),
        [
            (2000, 100.0, None, None, 100.0),
            (2004, 60.0, 2000, -10.0, 80.0),
            (2005, 90.0, 2004, 30.0, 75.0),
        ],
    )


def test_intensity_trend_for_varying_constant_and_single_year_series(run):
    rows = make_readings(
        "country year intensity",
        *(("A", 2000, 30.0), ("A", 2001, 10.0), ("A", 2002, 20.0), ("A", 0, 7.0)),
        *(("B", 2000, 0.1), ("B", 2003, 0.1), ("C", 2000, 5.0)),
    )
    assert_rows_equal(
        run(analysis.country_intensity_trend, silver_readings=rows),
        [
            ("A", 3, 2000, 2002, 20.0, -5.0, -0.5),
            ("B", 2, 2000, 2003, 0.1, 0.0, None),
            ("C", 1, 2000, 2000, 5.0, None, None),
        ],
    )


def test_selection_counts_apply_saved_filters(run):
    rows = make_readings(
        "country year", ("A", 2000), ("A", 2001), ("a", 2001), ("B", 2002)
    )
    selections = [
        (1, None, None, []),
        (2, 2001, None, ["A", "A", "B"]),
        (3, 2002, 2000, None),
        (4, None, None, [None]),
    ]
    assert_rows_equal(
        run(
            dashboard.selection_counts,
            silver_readings=rows,
            dashboard_selections=selections,
        ),
        [
            (1, 4, 3, 2000, 2002),
            (2, 2, 2, 2001, 2002),
            (3, 0, 0, None, None),
            (4, 0, 0, None, None),
        ],
    )


PREDICTIONS = [
    (1, "m", 0.0, 7.0),
    (2, "m", 4.0, 3.0),
    (2, "m", None, 3.0),
    (9, "m", 9.0, 2.0),
    (9, "m", 9.0, 2.0),
]
