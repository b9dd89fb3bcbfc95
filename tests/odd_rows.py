"""Edge-case rows for every source table. All names, values and malformed strings are synthetic test data."""

import json
from datetime import date
from itertools import count

from tests.support import at, make_cube_row

_id_counter = count(1_000_000)
REGION = "Provs län"
SPECIAL_CHARS_SECTOR = "Övrigt `m.m.` 'x' \\ ${y}_z"

TOTALS = {
    "Flatby": [500] * 6,
    "Nollby": [0] * 6,
    "Minusby": [-10, -20, -21, -25, -26, -30],
    "Vändby": [-90, -40, -30, -20, -10, -35],
    "Brantby": [1150, 650, 550, 450, 350, 250],
    "Evigby": [1000009, 1000004, 1000003, 1000002, 1000001, 1000000],
    "Likby": [None, 10, 30, 20, 40, 25],
    "Halvby": [2.675, 2.665, 0.125, 0.375, 1.005, 1e17],
    "Skräpby": [
        "12f",
        "0x1p3",
        "1e999",
        "٣",
        ".5",
        "5.",
        " +7\xa0",
        "1_000",
        "\x1f5",
        "1E+2",
    ],
    "Ensamby": [None, None, 7, None, None, None],
    "Kalvås": [900, 800, 700, 720, 650, 0],
    "Åre|Bo": [5, 6, 7, 8, 9, 10],
}


def _make_cube_row(*args, **kwargs) -> tuple:
    return make_cube_row(next(_id_counter), *args, **kwargs)


def _with_row_ids(*rows: tuple) -> list[tuple]:
    return [(next(_id_counter), *row) for row in rows]


def _make_response(
    kind: str,
    request: str,
    body: object,
    time: str = "10:00:00",
    status: int | None = 200,
) -> tuple:
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    return (
        next(_id_counter),
        kind,
        request,
        at(f"2026-05-01T{time}"),
        status,
        body_text,
    )


def _make_search_response(term: str, *hits: tuple, **kwargs) -> tuple:
    return _make_response(
        "search",
        term,
        {"search": [dict(zip(("id", "label"), hit)) for hit in hits]},
        **kwargs,
    )


def _make_claims_response(
    entity_id: str, about: str | None = None, time: str = "10:00:00", **properties: list
) -> tuple:
    claims = {
        property_id: [
            {"mainsnak": {} if value is None else {"datavalue": {"value": value}}}
            for value in values
        ]
        for property_id, values in properties.items()
    }
    return _make_response(
        "claims",
        entity_id,
        {"entities": {about or entity_id: {"claims": claims}}},
        time,
    )


def _make_charger_csv_line(name: str, vehicles: object, charge_points: object) -> str:
    return ",".join(
        f'"{field}"'
        for field in [name, 1, 2, vehicles, 3, charge_points, 4, 5, 6, 7, 8, 9]
    )


_duplicate_cube_row = _make_cube_row("Tvillingby", [9, 8, 7, 6, 5, 4])
_duplicate_response = _make_response("claims", "Q-retried", None, "09:00:00", 503)

EDGE_CASE_ROWS = {
    "emission_cube": [
        *[_make_cube_row(name, values) for name, values in TOTALS.items()],
        *[
            _make_cube_row(name, values, sector="Huspannor")
            for name, values in TOTALS.items()
        ],
        *[
            _make_cube_row("Flatby", [500] * 6, sector=sector)
            for sector in ("Maskinpark", "Fordonstrafik", SPECIAL_CHARS_SECTOR)
        ],
        _make_cube_row("Flatby", [1] * 6, sector="Bara detaljer", subsector="Del"),
        _make_cube_row("Flatby", [2] * 6, sector="HUSPANNOR"),
        *[_duplicate_cube_row] * 3,
        _make_cube_row("Tvillingby", [1, 2, 3, 4, 5, 6], region="Annat län"),
        _make_cube_row(
            "Tvillingby", [1, 2, 3, 4, 5, 6], region="Annat län", sector="Huspannor"
        ),
        _make_cube_row("Tvillingby", [7] * 6, sector="Maskinpark"),
        _make_cube_row("Hemlösby", [1, 2, 3, 4, 5, 6], region="Alla"),
        _make_cube_row("Alla", [0] * 6),
        _make_cube_row("Alla", [80] * 6, sector="Maskinpark"),
        _make_cube_row("Alla", [-5] * 6, sector="Fordonstrafik"),
        _make_cube_row("Alla", [9, 8, "..", 6, 5, 4], region="Tomt län"),
        # History of one series: a reformatted duplicate, an update, a timestamp tie, a revert, and a late-arriving row.
        _make_cube_row(
            "Luckby",
            [9, 8, 7, 6, None, None],
            edition=2024,
            published="2024-06-15",
            received="2024-06-30T23:59:59",
        ),
        _make_cube_row(
            "Luckby",
            ["9.0", " 8", 7, 6, "-", None],
            edition=2024,
            published="2024-06-20",
            received="2024-07-01",
        ),
        _make_cube_row(
            "Luckby",
            [9, 9, 9, 9, 9, None],
            edition=2025,
            published="2025-06-15",
            received="2025-07-15",
        ),
        _make_cube_row(
            "Luckby",
            [9, 4, 3, 2, 1, 77],
            edition=2025,
            published="2025-06-15",
            received="2025-07-15T00:00:01",
        ),
        _make_cube_row("Luckby", [9, 8, 7, 6, None, None], published="2026-08-01"),
        _make_cube_row("Luckby", [9, 8, 7, 6, 5, 4], received="2026-06-30T23:59:59"),
        _make_cube_row(
            "Luckby",
            [3, 2, None, None, None, None],
            edition=2022,
            published="2022-06-15",
            received="2026-12-31",
        ),
        _make_cube_row(
            "Flatby",
            [3, None, None, None, None, None],
            edition=2017,
            published="2017-06-15",
            received="2026-07-01",
        ),
    ],
    "territory_codes": _with_row_ids(
        *[
            (f"900001{n:06d}", name)
            for n, name in enumerate(
                [*TOTALS, "Tvillingby", "Luckby", "Hemlösby", "Tomby"]
            )
        ],
        ("900001", REGION),
        ("900001", "Andra namnet län"),
        ("900002", None),
        ("900002", "Sent namn län"),
        ("900002000001", "Namnlösby"),
        ("900003000001", "Tvillingby"),
        ("900003000002", None),
        ("900001 00001", "Ekviks stad"),
        ("90000100001", "Kortby"),
        (None, "Fotnot"),
    ),
    "territory_lists": _with_row_ids(
        *[
            ("consumption_municipal", name, "5314.5")
            for name in [*TOTALS, "Tvillingby", "Tomby", "Ekviks stad"]
        ],
        ("consumption_municipal", "Luckby", "#REF!"),
        ("consumption_municipal", "Luckby", "1"),
        ("consumption_regional", REGION, "6000"),
        ("population", "900001000000 Flatby", "0"),
        ("population", "Nollby", "12"),
        ("population", "900001000002\nMinusby", "-4"),
        ("population", "900001000003-Vändby", "3"),
        ("procurement_evidence", "Flatby", " "),
        ("procurement_evidence", "Kalvås", ""),
        ("procurement_evidence", "Nollby", None),
        ("procurement_evidence", None, "https://example.org/krav"),
        ("procurement_survey", " Kalvås kommun\xa0", "1"),
        ("procurement_survey", "Nollbys stad", "ja"),
        ("procurement_survey", "Nollby kommun", "1"),
        ("procurement_survey", "Nollbys kommunala stadsnät AB", "1"),
        ("emblem_municipal", "Flatby", "https://example.org/flatby.svg"),
        ("emblem_municipal", "Flatbys kommun", ""),
        ("emblem_municipal", "Ekvik", "https://example.org/ekvik.svg"),
        ("emblem_municipal", "Kalvå", "https://example.org/kalva.svg"),
        ("emblem_regional", REGION, None),
        ("emblem_regional", REGION, "https://example.org/later.svg"),
    ),
    "ev_shares": _with_row_ids(
        ("Flatby", *[0.5] * 10),
        ("Flatby", *[0.1] * 10),
        ("Nollby", *[0.0] * 10),
        ("Brantby", *[0.0] * 5, *[1.0] * 5),
        ("Vändby", *[0.9 - 0.1 * n for n in range(10)]),
        ("Skräpby", float("nan"), float("inf"), 0.2, 0.1, 7.0, -0.3, 0.5, 0.6),
        ("Ensamby", 0.3),
        (None, *[0.05 * n for n in range(10)]),
    ),
    "car_registrations": _with_row_ids(
        ("\tFlatby\xa0", "1", "1", "30", "–", "60"),
        ("Flatby", "1", "1", "1", "1", "2"),
        ("Nollby", " - ", "\xa0", "1", "1", "0"),
        ("Brantby", "1 000", "1\xa0000", None, None, "7"),
        (None, "1", "1", "1", "1", "4"),
    ),
    "new_car_totals": _with_row_ids(
        *[
            (name, year, 40)
            for name in ("Flatby", "Brantby", "Skräpby", "Tomby", None)
            for year in range(2014, 2027)
        ],
        ("Flatby", 2015, 999),
        ("Vändby", 2015, None),
        ("Vändby", 2015, 7),
        ("Vändby", 2016, -1),
        ("Vändby", None, 7),
    ),
    "bicycle_lanes": _with_row_ids(
        (4, "Nollby", "1.9", "1.9", "-"),
        (5, "Minusby", "-1.9", "1e15", "0"),
        (6, "Flatby", "1", "2", "3"),
        (7, "Evigby", "1e16", "1", "1"),
        (8, "Likby", "–", "1", "1"),
        (9, "Molvang", " - ", "1", None),
        (3, "Vändby", "1", "1", "1"),
    ),
    "climate_plans": _with_row_ids(
        ("Flatbys kommun", None, None, None),
        ("Flatby", "https://example.org/plan.pdf", "2020", "later"),
        ("Kalvås stad", "", "ca 2020", 'rad ett\r\n"två"   \\ 🌍' * 2000),
        ("Nollbys kommun\n", "HTTP://example.org", "", ""),
        (" Trelu kommun", "http", None, None),
    ),
    "council_rule": _with_row_ids(
        (
            "Flatbys",
            None,
            " A,\xa0b ",
            None,
            ",,",
            "A",
            None,
            None,
            None,
            None,
            "Nya, Listan,",
        ),
        ("Kalvås", "", None),
        ("Nollbys kommun ", "A", "A"),
        (" Trelu kommun", "B", "B"),
        (None, "B", "B"),
    ),
    "charger_files": _with_row_ids(
        (
            "municipal",
            date(2025, 12, 31),
            "\ufeffheader\r\n\r\n"
            + "\r\n".join(
                [
                    _make_charger_csv_line(" FLATBY\xa0", "312.0", 0),
                    _make_charger_csv_line("NOLLBY", 10, "NaN"),
                    _make_charger_csv_line("NOLLBY", 10, 2),
                    _make_charger_csv_line("NOLLBY", 30, 2),
                    _make_charger_csv_line("NEDRE BO-EK 2A ÖST LÄN", 1, 1),
                    _make_charger_csv_line('A, ""B"" \\', 1, 1),
                    _make_charger_csv_line(" ", 1, 1),
                    "#BARE,1,2,8,3,4,,,,,,",
                    _make_charger_csv_line("UNCLOSED", 1, 1)[:-1],
                    _make_charger_csv_line("THIRTEEN", 1, 1) + ",",
                    " ",
                ]
            ),
        ),
        (
            "regional",
            date(2025, 12, 31),
            "\n" + _make_charger_csv_line("PROVS LÄN", 9, 4) + "\n",
        ),
        (
            "regional",
            date(2021, 12, 31),
            "header\n" + _make_charger_csv_line("PROVS LÄN", 5, 1),
        ),
        (
            "national",
            date(2025, 12, 31),
            "header\n" + _make_charger_csv_line("SVERIGE", 5, 1),
        ),
        ("municipal", date(2025, 12, 31), ""),
    ),
    "entity_responses": [
        _make_search_response(
            "Habo", ("Q2", "Håbo kommun"), ("Q1", "Habo kommun"), ("Q9", "Habo")
        ),
        _make_search_response("Håbo", ("Q1", "Habo kommun"), ("Q2", " Håbos KOMMUN ")),
        _make_search_response(
            "Flatby",
            (None, "Flatby"),
            ("Q3",),
            ("Q4", "Flatby Municipality"),
            ("Q4", None),
            ("Q5", "x"),
            ("Q6", ""),
        ),
        _make_search_response(
            "Nollby",
            ("Q7", "Nollbys municipality"),
            ("Q8", "Nollby stad"),
            ("Q-array", ""),
            ("Q-error", ""),
            (77, ""),
        ),
        _make_search_response("Provland", ("Q6", "Provland")),
        _make_search_response("Kalvås", ("Q1", "Habo kommun")),
        _make_response(
            "search", "Kalvås", '{"search":[{"id":"Q1","label":"x"}]} trailing'
        ),
        _make_response("search", "Evigby", '{"search":[{"id":"Q1"}]},{"search":[]}'),
        _make_response("search", "Minusby", "{'search':[{'id':'Q1'}]}"),
        _make_response("search", "Vändby", {"search": {"id": "Q1"}}),
        _make_response(
            "search",
            "Brantby",
            {"search": ["Q1", None, [], {"id": "Q1", "label": "Brantby"}]},
            status=503,
        ),
        _make_response("search", "Likby", ' \n{"search":[]}\n'),
        _make_claims_response(
            "Q1", P94=["Habo vapen ~*+%/é(1).svg"], P154=["logo.png"]
        ),
        _make_claims_response("Q2", P94=["old.svg"], time="09:00:00"),
        _make_claims_response(
            "Q2", P94=[], P154=[None, "", {"id": "x"}, 5, "Håbo logo.png"]
        ),
        _make_claims_response("Q3", about="Q1", P94=["other.svg"]),
        _make_claims_response("Q4", P94=[None], P154=["never reached.png"]),
        _make_claims_response("Q5", P18=["kyrka.jpg"]),
        _make_claims_response("Q6", P18=["kyrka.jpg", "Coat of ARMS.png"]),
        _make_response("claims", "Q7", {"entities": {"Q7": {"claims": []}}}),
        _make_response(
            "claims",
            "Q8",
            '{"entities":{"Q8":{"claims":{"P94":[{"mainsnak":{"datavalue":{"value":"cut.svg"}}}]}',
        ),
        _make_response("claims", "Q-array", "[{}]"),
        _make_response("claims", "Q-error", {"error": None}),
        *[_duplicate_response] * 2,
        *[
            _make_response("claims", "Q-retried", "", time, None)
            for time in ("09:30:00", "10:00:00.000001", "10:29:00")
        ],
        _make_response("claims", "Q-retried", "{}", "10:29:00"),
    ],
    "sheet_cells": [
        *[
            (901, "Alla", 5, col, year)
            for col, year in enumerate(
                ["2020", "2021", "2021", "1989", " 2022", "2024"], 1
            )
        ],
        (901, "Alla", 2, 1, "Terr_CO2e_bio"),
        *[
            (901, "Alla", 6, col, cell)
            for col, cell in [
                (1, "Terr_CO2e_foss"),
                (3, "1"),
                (4, "2"),
                (6, "41 250 000"),
            ]
        ],
        *[
            (901, "Alla", 7, col, cell)
            for col, cell in [(1, "Terr_CO2e_foss"), (2, "5")]
        ],
        *[
            (901, "Alla", 8, col, cell)
            for col, cell in [(1, "Kons_utlandet"), (2, "1\xa0000"), (6, "2.675")]
        ],
        *[
            (901, "Alla", 9, col, cell)
            for col, cell in [(1, "Export av oljeprodukter"), (2, "90"), (6, "30")]
        ],
        (901, "Alla", 10, 40, "only a remark"),
        (901, "E-handel", 6, 2, "2025"),
        (901, "E-handel", 7, 2, "4"),
        (902, "E-handel", 6, 2, "2025"),
        (902, "E-handel", 7, 1, "Provland"),
        (902, "E-handel", 8, 1, "Annat"),
        (903, "Noter", 5, 2, "2020"),
    ],
}
