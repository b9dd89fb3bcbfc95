"""Small test cases with hand-calculated expected results. All places, values and responses are synthetic."""

import json
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.jobs import started
from tests.support import assert_same_rows, at, make_cube_row, write_tables
from tonnewise.settings import INVENTORY_YEARS

REGION = "Provs län"
CODES = [
    (1, "000001", REGION),
    (2, "000001000001", "Ale"),
    (3, "000001000002", "Bo"),
    (4, "000009000001", "Ek"),
]
FALLING = [130, 80, 70, 60, 50, 40]
FALL_PERCENT = 100 * ((40 / 130) ** (1 / 9) - 1)
EMBLEM_RESPONSE = {
    "entities": {
        "Q2": {"claims": {"P94": [{"mainsnak": {"datavalue": {"value": "Ale.svg"}}}]}}
    }
}


def make_response(
    row_id: int, kind: str, request: str, body: dict, status: int = 200
) -> tuple:
    return (row_id, kind, request, at("2026-05-01"), status, json.dumps(body))


def budget(baseline: float, years: int) -> float:
    return sum(baseline * 0.8828**year for year in range(years))


def search(row_id: int, term: str, *hits: tuple) -> tuple:
    return make_response(
        row_id,
        "search",
        term,
        {"search": [dict(zip(("id", "label"), hit)) for hit in hits]},
    )


def claims(row_id: int, entity_id: str, **properties: list) -> tuple:
    entity_claims = {
        name: [{"mainsnak": {"datavalue": {"value": v}}} for v in values]
        for name, values in properties.items()
    }
    return make_response(
        row_id,
        "claims",
        entity_id,
        {"entities": {entity_id: {"claims": entity_claims}}},
    )


def sheet(workbook_id: int, name: str, rows: dict[int, list]) -> list[tuple]:
    return [
        (workbook_id, name, row, *cell)
        for row, cells in rows.items()
        for cell in enumerate(cells, start=1)
        if cell[1]
    ]


def fit_annual_slope(shares: list) -> float:
    return float(
        np.polyfit(
            *zip(*[(x, 100 * y) for x, y in enumerate(shares) if y is not None]), 1
        )[0]
    )


def make_expected_scenario(slope: float, years: int, rate: float) -> tuple:
    """Return the combined counts and sums for Ale (baseline 20, 30 tonnes emitted) and a linear trend through 56 in 2024."""
    baseline = 56 + 2 * slope
    budget_factor = sum((1 - rate) ** year for year in range(years))
    projected = sum(baseline + slope * year for year in range(years))
    allowed = baseline * budget_factor
    return (
        2,
        1 + (projected <= allowed),
        30 + projected,
        20 * budget_factor + allowed,
        max(projected - allowed, 0.0),
    )


def make_expected_profile(table: str, column: str, null_count: int) -> tuple:
    return (table, column, null_count, 0, 0, 0, 0, 0, 0.0, 0.0)


# Ale reaches zero in 2028, Bo stays at 100 and Ek has a missing value.
TOTALS = [
    make_cube_row(1, "Ale", FALLING),
    make_cube_row(2, "Bo", [100] * 6),
    make_cube_row(3, "Ek", [1, "..", 1, 1, 1, 1]),
]
SHARES = [0.01, 0.02, 0.05, 0.04, 0.11, 0.3, 0.42, 0.55, 0.6, 0.58]
SPARSE_SHARES = [None, 0.1, None, None, 0.15, 0.4, None, None, None, 0.3]
INDICATORS = sorted(
    """historicalEmissionChangePercent totalConsumptionEmission electricVehiclePerChargePoints electricCarChangePercent
       bicycleMetrePerCapita procurementScore""".split()
)

# Job name -> (input tables, expected rows).
CASES = {
    "subtotal_reconciliation": (
        {
            "emission_cube": [
                make_cube_row(1, "Ale", [100]),
                make_cube_row(2, "Ale", [60], sector="Hus"),
                make_cube_row(3, "Ale", [60], sector="Hus", subsector="Del"),
                make_cube_row(4, "Ale", [39], sector="Trafik"),
                make_cube_row(5, "Ale", [".."], sector="Trafik", subsector="Del"),
                make_cube_row(6, "Alla", [102]),
            ]
        },
        [
            ("subsector", "Trafik", "Alla", REGION, "Ale", 2024, 39.0, 0.0, 39.0, 1, 1),
            (
                "municipality",
                "Alla",
                "Alla",
                REGION,
                "Alla",
                2024,
                102.0,
                100.0,
                2.0,
                1,
                0,
            ),
            ("sector", "Alla", "Alla", REGION, "Alla", 2024, 102.0, 0.0, 102.0, 0, 0),
        ],
    ),
    "edition_revisions": (
        {
            "emission_cube": [
                make_cube_row(1, "Ale", [10, None], edition=2024),
                make_cube_row(2, "Ale", [12, 5], edition=2025),
                make_cube_row(3, "Ale", [13, 5], edition=2025),
                make_cube_row(4, "Ale", [13, 4], edition=2026),
                make_cube_row(5, "Bo", [10, None], edition=2024),
                make_cube_row(6, "Bo", [5, None], edition=2025),
                make_cube_row(7, "Ek", [10, None], edition=2024),
                make_cube_row(8, "Ek", [99, None], edition=2026),
            ]
        },
        [
            (2025, "municipal", "Alla", 2023, 2, 2, -2.0, 8.0, 5.0),
            (2026, "municipal", "Alla", 2023, 1, 0, 0.0, 0.0, 0.0),
            (2026, "municipal", "Alla", 2024, 1, 1, -1.0, 1.0, 1.0),
        ],
    ),
    "trend_outliers": (
        {
            "emission_cube": [
                make_cube_row(1, "Ale", [100, 100, 100, 100, 100, 127]),
                make_cube_row(2, "Bo", [100, 100, 60, 100, 100, 100]),
                make_cube_row(3, "Ek", [100, 100, 75, 100, 100, 100]),
                make_cube_row(4, "Ö", [None, 100, 100, 100, 100, 900]),
            ]
        },
        [
            ("Alla", "Alla", REGION, "Ale", 2024, 127.0, 100.0, 27.0, True),
            ("Alla", "Alla", REGION, "Bo", 2021, 60.0, 100.0, -40.0, False),
        ],
    ),
    "trend_backtest": (
        {
            "emission_cube": [
                make_cube_row(1, "Ale", [150, 100, 90, 80, 70, 50]),
                make_cube_row(2, "Bo", [85, 35, 25, 15, 5, 10]),
            ]
        },
        [
            ("municipal", "Alla", "lad", 2, 0.0, 10.0, 100 * 20 / 60),
            ("municipal", "Alla", "ols", 2, 0.0, 10.0, 100 * 20 / 60),
            ("municipal", "Alla", "flat", 2, 7.5, 12.5, 100 * 25 / 60),
        ],
    ),
    "outlook_by_edition": (
        {
            "emission_cube": [
                make_cube_row(1, "Ale", [100, 100, 100, 100, None, None], edition=2024),
                make_cube_row(2, "Ale", [180, 130, 120, 110, 100, 999], edition=2025),
                make_cube_row(3, "Ale", [180, 130, 120, 110, 100, None], edition=2026),
            ]
        },
        [
            ("Ale", 2024, 0.0, 2700.0, budget(100, 27), False, None),
            ("Ale", 2025, -10.0, 360.0, budget(80, 26), True, True),
            ("Ale", 2026, None, None, None, None, None),
        ],
    ),
    "indicator_rankings": (
        {
            "territory_codes": CODES,
            "territory_lists": [
                (1, "consumption_municipal", "Ale", "5000.4"),
                (2, "consumption_municipal", "Bo", "5000"),
                (3, "consumption_municipal", "Ek", "4000"),
                (4, "procurement_evidence", "Ale", None),
                (5, "procurement_evidence", "Bo", "link"),
            ],
        },
        [
            ("totalConsumptionEmission", "Ek", None, 4.0, 1, None, 3, 200 / 3),
            ("totalConsumptionEmission", "Ale", REGION, 5.0, 2, 1, 3, 0.0),
            ("totalConsumptionEmission", "Bo", REGION, 5.0, 2, 1, 3, 0.0),
            ("procurementScore", "Bo", REGION, 2.0, 1, 1, 2, 50.0),
            ("procurementScore", "Ale", REGION, 0.0, 2, 2, 2, 0.0),
        ],
    ),
    "policy_outcomes": (
        {
            "territory_codes": CODES,
            "emission_cube": [
                make_cube_row(1, "Ale", [5] * 6),
                make_cube_row(2, "Bo", FALLING),
            ],
            "council_rule": [
                (1, "Ales kommun", "M", "M", "S"),
                (2, "Bo", "", "S", "S"),
                (3, "Bo", "V", "V"),
            ],
            "territory_lists": [(1, "procurement_evidence", "Ale", "link")],
            "climate_plans": [
                (1, "Bo kommun", "http://example.org"),
                (2, "Ek", "under way"),
            ],
        },
        [
            ("party", "M", 1, 1, 0, 0.0),
            ("party", "S", 2, 2, 1, FALL_PERCENT / 2),
            ("chair", "M", 1, 1, 0, 0.0),
            ("procurement", "2", 1, 1, 0, 0.0),
            ("plan", "yes", 1, 1, 1, FALL_PERCENT),
            ("plan", "no", 2, 1, 0, 0.0),
        ],
    ),
    "entity_fetch_backlog": (
        {
            "territory_codes": CODES,
            "entity_responses": [
                make_response(
                    1,
                    "search",
                    "Ale",
                    {"search": [{"id": "Q1"}, {"id": "Q2"}, {"id": "Q3"}]},
                ),
                make_response(2, "search", "Bo", {"error": "busy"}),
                make_response(3, "search", "Ek", {"search": [{"id": "Q4"}]}),
                make_response(4, "claims", "Q1", {}),
                *[make_response(5, "claims", "Q1", {}, status=503)] * 2,
                make_response(6, "claims", "Q2", EMBLEM_RESPONSE, status=500),
            ],
        },
        [
            ("search", "Bo", "unreadable", 1),
            ("search", REGION, "never", 0),
            ("claims", "Q1", "failed", 2),
            ("claims", "Q4", "never", 0),
        ],
    ),
    "regional_rechargeable_share": (
        {
            "territory_codes": CODES,
            "ev_shares": [
                (1, "Ale", *[0.1] * 10),
                (2, "Bo", *[0.5] * 10),
                (3, "Ek", *[0.9] * 10),
            ],
            "new_car_totals": [
                (1, "Ale", 2024, 100),
                (2, "Bo", 2024, 300),
                (3, "Bo", 2024, 1),
                (4, "Bo", 2023, -1),
            ],
            "car_registrations": [
                (1, " Ale ", "0", "0", "30", "–", "60"),
                (2, REGION, "0", "0", "1", "1", "900"),
            ],
        },
        [
            *[(REGION, year, 0, 0.0, None, None) for year in range(2015, 2024)],
            (REGION, 2024, 2, 400.0, 40.0, None),
            (REGION, 2025, 1, 60.0, 50.0, None),
        ],
    ),
    "rank_candidates": (
        {
            "entity_responses": [
                search(1, "Ale", ("Q9", "Ale kommun")),
                search(
                    2,
                    "Ale",
                    *[
                        ("Q1", "Ale river"),
                        ("Q2", "Ale"),
                        (None, "Ale kommun"),
                        ("Q3", "Åle kommun"),
                    ],
                    *[
                        ("Q4", " Ales KOMMUN"),
                        ("Q5", "Ale Municipality"),
                        ("Q6",),
                        ("Q7", "ale"),
                        ("Q8", "Ale stad"),
                    ],
                ),
            ]
        },
        [
            ("Ale", 1, "Q4", " Ales KOMMUN", 5, 1),
            ("Ale", 2, "Q5", "Ale Municipality", 6, 1),
            ("Ale", 3, "Q3", "Åle kommun", 4, 2),
            ("Ale", 4, "Q2", "Ale", 2, 3),
            ("Ale", 5, "Q8", "Ale stad", 9, 3),
            ("Ale", 6, "Q1", "Ale river", 1, 4),
            ("Ale", 7, "Q6", "", 7, 4),
            ("Ale", 8, "Q7", "ale", 8, 4),
        ],
    ),
    "pick_claim_image": (
        {
            "entity_responses": [
                claims(
                    1,
                    "arms first",
                    P18=["vapen.png"],
                    P154=["logo.svg"],
                    P94=[None, "", "Ale arms 2.svg", "b"],
                ),
                claims(2, "logo next", P94=[], P18=["vapen.png"], P154=["logo.svg"]),
                claims(
                    3,
                    "named like arms",
                    P18=["Church.jpg", "Ale Coat of Arms.png", "vapen.png"],
                ),
                claims(4, "named in Swedish", P18=["KommunVAPEN.png"]),
                claims(5, "a mere picture", P18=["Church.jpg"]),
                claims(6, "no fall-through", P94=[None], P154=["logo.svg"]),
                claims(7, "no image", P31=[{"id": "Q1"}]),
                make_response(8, "claims", "another entity", EMBLEM_RESPONSE),
            ]
        },
        [
            ("arms first", "P94", "Ale_arms_2.svg"),
            ("logo next", "P154", "logo.svg"),
            ("named like arms", "P18", "Ale_Coat_of_Arms.png"),
            ("named in Swedish", "P18", "KommunVAPEN.png"),
            ("a mere picture", "P18", None),
            ("no fall-through", "P94", None),
            ("no image", None, None),
            ("another entity", None, None),
        ],
    ),
    "resolve_emblem": (
        {
            "entity_responses": [
                search(
                    1,
                    "Ale",
                    ("Q1", "Ale river"),
                    ("Q2", "Ale"),
                    ("Q3", "Ale kommun"),
                    ("Q4", "Ale kommun"),
                ),
                search(2, "Bo", ("Q3", "Bo")),
                *[
                    claims(3, "Q1", P94=["river.svg"]),
                    claims(4, "Q2", P154=["Å (1).svg"]),
                    claims(5, "Q3", P18=["a"]),
                ],
            ]
        },
        [
            (
                "Ale",
                "Q2",
                3,
                3,
                "Å_(1).svg",
                "https://media.example/file/%C3%85_%281%29.svg",
            ),
            ("Bo", *[None] * 5),
        ],
    ),
    "shared_emblem_audit": (
        {
            "entity_responses": [
                *[
                    search(1, "Ale", ("Q1", "Åle kommun")),
                    search(2, "Åle", ("Q1", "Åle kommun")),
                ],
                *[search(3, "Bo", ("Q2", "Bo")), search(4, "Ek", ("Q3", "Ekvik"))],
                *[
                    claims(5 + number, f"Q{number}", P94=["a.svg"])
                    for number in (1, 2, 3)
                ],
            ]
        },
        [
            ("Ale", "Q1", 2, True, "Åle"),
            ("Åle", "Q1", 2, False, "Åle"),
            ("Ek", "Q3", 1, True, None),
        ],
    ),
    "emblem_lookup": (
        {
            "territory_codes": CODES,
            "climate_plans": list(
                enumerate(["Ales kommun", "Bo stad", "Ale kommun ", "ale"])
            ),
            "emission_cube": [
                make_cube_row(1, "Alla", [1], region="Provs stad"),
                make_cube_row(2, "Alla", [1], region="Provs"),
            ],
            "territory_lists": [
                *[
                    (2, "emblem_municipal", "Ale", "second"),
                    (1, "emblem_municipal", "Ale", "first"),
                ],
                *[
                    (3, "emblem_municipal", "Bo stad", ""),
                    (4, "emblem_municipal", "Bo", "bo"),
                ],
                *[
                    (5, "emblem_regional", "Prov", "short"),
                    (6, "emblem_regional", "Provs", "long"),
                ],
            ],
        },
        [
            ("municipal", "Ale", "exact", "first"),
            ("municipal", "Ales kommun", "fallback", "first"),
            ("municipal", "Bo", "exact", "bo"),
            ("municipal", "Bo stad", "exact", None),
            *[
                ("municipal", name, "none", None)
                for name in ("Ek", "Ale kommun ", "ale")
            ],
            ("regional", "Provs", "exact", "long"),
            ("regional", "Provs stad", "none", None),
        ],
    ),
    "emblem_refresh": (
        {
            "territory_codes": [
                *CODES,
                (5, "000001000003", "Ales kommun"),
                (6, "000002", "Tomt län"),
            ],
            "territory_lists": [(1, "emblem_municipal", "Bo", "stored long ago")],
            "entity_responses": [
                search(1, "Ale", ("Q2", "Ale")),
                make_response(2, "claims", "Q2", EMBLEM_RESPONSE),
                search(3, "Bo"),
            ],
        },
        [
            (
                "municipal",
                "Ale",
                "000001000001",
                REGION,
                "https://media.example/file/Ale.svg",
                2,
                2,
            ),
            (
                "municipal",
                "Ales kommun",
                "000001000003",
                REGION,
                "https://media.example/file/Ale.svg",
                2,
                2,
            ),
            ("municipal", "Bo", "000001000002", REGION, None, 2, 2),
            ("municipal", "Ek", "000009000001", None, None, 2, 2),
            ("regional", REGION, None, REGION, None, 0, 1),
        ],
    ),
    "ev_change_rate": (
        {
            "ev_shares": [
                (1, "Ale", *SHARES),
                (2, "Ale", *SPARSE_SHARES),
                (3, "Bo", *SHARES),
                (4, None, 0.5),
            ],
            "car_registrations": [
                (1, " Ale ", "1", "1", "40", "21", "100"),
                (2, "Ale", "0", "0", "1", "0", "1"),
            ],
        },
        [
            (
                1,
                "Ale",
                11,
                fit_annual_slope([*SHARES, 0.61]),
                fit_annual_slope([*SHARES, 0.61]),
            ),
            (2, "Ale", 5, None, fit_annual_slope([*SPARSE_SHARES, 0.61])),
            (3, "Bo", 10, None, fit_annual_slope(SHARES)),
            (4, None, 1, None, None),
        ],
    ),
    "national_category_totals": (
        {
            "sheet_cells": [
                *sheet(
                    1,
                    "Alla",
                    {
                        5: ["", "2023", "2024"],
                        6: ["Terr_CO2e_foss", "..", "1 000"],
                        8: ["Annat", "9"],
                    },
                ),
                *sheet(1, "Alla", {7: ["Terr_CO2e_bio", None, "20"]}),
                *sheet(
                    1, "E-handel", {6: ["", "2024", "2025"], 7: ["Norrland", "3", "4"]}
                ),
            ]
        },
        [
            *[
                (1, "Norrland", "fossil", 2023, None),
                (1, "Norrland", "fossil", 2024, 1000.0),
            ],
            *[
                (1, "Norrland", "biogenic", 2023, None),
                (1, "Norrland", "biogenic", 2024, 20.0),
            ],
            *[
                (1, "Norrland", "e_commerce", 2024, 3.0),
                (1, "Norrland", "e_commerce", 2025, 4.0),
            ],
            *[
                (1, "Norrland", "total", *total)
                for total in [(2023, 0.0), (2024, 1023.0), (2025, 4.0)]
            ],
        ],
    ),
    "budget_path": (
        {
            "territory_codes": CODES[:2] + CODES[3:],
            "emission_cube": [*TOTALS, make_cube_row(4, "Alla", [0] * 6)],
        },
        [
            ("municipal", "Ale", 2026, 20.0, 20.0, 20.0, 20.0),
            ("municipal", "Ale", 2027, 17.656, 10.0, 37.656, 30.0),
            ("municipal", "Ale", 2028, 15.5867168, 0.0, 53.2427168, 30.0),
            *[
                (
                    "municipal",
                    "Ale",
                    2026 + k,
                    20 * 0.8828**k,
                    0.0,
                    budget(20, k + 1),
                    30.0,
                )
                for k in range(3, 25)
            ],
            *[
                ("regional", REGION, year, 0.0, 0.0, 0.0, 0.0)
                for year in range(2026, 2051)
            ],
        ],
    ),
    "budget_exhaustion_year": (
        {
            "territory_codes": CODES,
            "emission_cube": [*TOTALS, make_cube_row(4, "Alla", [0] * 6)],
        },
        [
            (
                "municipal",
                "Ale",
                budget(20, 25),
                30.0,
                None,
                0.0,
                3000 / budget(20, 25),
            ),
            # A budget of 815 tonnes covers eight years at 100 tonnes per year.
            (
                "municipal",
                "Bo",
                budget(100, 25),
                2500.0,
                2034,
                2500 - budget(100, 25),
                50_000 / budget(100, 25),
            ),
            ("regional", REGION, 0.0, 0.0, None, 0.0, None),
        ],
    ),
    "budget_scenarios": (
        # Bo's best-fit line passes through four data points with a 2015 cutoff, and through 2021 and 2023 with a 2020 cutoff.
        {
            "territory_codes": CODES,
            "emission_cube": [
                *TOTALS[::2],
                make_cube_row(2, "Bo", [74, 60, 60, 60, 58, 56]),
            ],
        },
        [
            (
                cutoff_year,
                end_year,
                rate,
                *make_expected_scenario(slope, end_year - 2025, rate / 10_000),
            )
            for cutoff_year, slope in [(2015, -2.0), (2020, -1.0)]
            for end_year in (2045, 2050)
            for rate in (500, 700, 1000, 1172, 1500)
        ],
    ),
    "net_zero_timeline": (
        {
            "territory_codes": [
                *CODES,
                (5, "000001000003", "Sen"),
                (6, "000001000004", "Tom"),
            ],
            "emission_cube": [
                *TOTALS,
                make_cube_row(4, "Sen", [25, 20, 19, 18, 17, 16]),
            ],
        },
        [
            ("2020", 1, 20.0, 1, 100 / 3),
            ("2040", 1, 14.0, 2, 200 / 3),
            ("never", 1, 100.0, None, None),
            ("unknown", 2, None, None, None),
        ],
    ),
    "level_totals": (
        {
            "emission_cube": [
                *[
                    make_cube_row(9, "Ale", [5, 5], published="2025-06-15"),
                    make_cube_row(1, "Ale", [1]),
                ],
                *[
                    make_cube_row(2, "Alla", [7]),
                    make_cube_row(3, "Alla", [8], region="Alla"),
                ],
                *[
                    make_cube_row(4, "Ale", [9], region="Alla"),
                    make_cube_row(5, "Ale", [9], sector="Hus"),
                ],
            ]
        },
        [
            (*territory, year, tonnes if year == 2024 else None)
            for *territory, tonnes in [
                ("municipal", REGION, "Ale", "Ale", None, 1.0),
                ("regional", REGION, "Alla", REGION, None, 7.0),
                ("national", "Alla", "Alla", "Sverige", "Sweden", 8.0),
            ]
            for year in INVENTORY_YEARS
        ],
    ),
    "annual_interpolation": (
        {
            "emission_cube": [
                make_cube_row(1, "Ale", [10, 0, "..", -4, None, None]),
                make_cube_row(2, "Bo", [".."]),
            ]
        },
        [
            (
                "municipal",
                REGION,
                "Ale",
                year,
                tonnes,
                year in (2015, 2020, 2022),
                running_total,
            )
            for emissions in [[10.0, 8.0, 6.0, 4.0, 2.0, 0.0, -2.0, -4.0]]
            for year, tonnes, running_total in zip(
                range(2015, 2023), emissions, accumulate(emissions)
            )
        ],
    ),
    "sector_matrix": (
        {
            "emission_cube": [
                make_cube_row(1, "Ale", [1.005], sector="El. o_värme (a)"),
                *[
                    make_cube_row(2, "Alla", [2, None], sector="Hus"),
                    make_cube_row(3, "Bo", [3], sector="Hus", subsector="Del"),
                ],
            ]
        },
        [
            (level, REGION, name, column, emissions.get(column))
            for level, name, emissions in [
                ("municipal", "Ale", {"2024_El. o_värme (a)": 1.005}),
                ("regional", "Alla", {"2023_Hus": 2.0}),
            ]
            for column in [
                f"{year}_{sector}"
                for year in INVENTORY_YEARS
                for sector in ("El. o_värme (a)", "Hus")
            ]
        ],
    ),
    "dominant_sectors": (
        {
            "emission_cube": [
                make_cube_row(row_id, "Ale", [tonnes], sector=sector)
                for row_id, (sector, tonnes) in enumerate(
                    zip(["Alla", *"bZcde"], [999, 20, 20, 50, 10, -5])
                )
            ]
        },
        [
            ("municipal", REGION, "Ale", 1, "c", 50.0, 50.0, 50.0),
            ("municipal", REGION, "Ale", 2, "Z", 20.0, 20.0, 70.0),
            ("municipal", REGION, "Ale", 3, "b", 20.0, 20.0, 90.0),
        ],
    ),
    "sector_change_contribution": (
        {
            "emission_cube": [
                *[
                    make_cube_row(1, "Ale", FALLING, sector="Hus"),
                    make_cube_row(2, "Ale", [70, 0, 0, 0, 0, 80], sector="Trafik"),
                ],
                *[
                    make_cube_row(3, "Ale", [500], sector="Ny"),
                    make_cube_row(4, "Bo", [0, 0, 0, 0, 0, 5], sector="Hus"),
                ],
            ]
        },
        [
            ("municipal", REGION, "Ale", "Hus", -90.0, -45.0, -40.0),
            ("municipal", REGION, "Ale", "Trafik", 10.0, 5.0, -40.0),
            ("municipal", REGION, "Bo", "Hus", 5.0, None, None),
        ],
    ),
    "registry_inventory_mismatch": (
        {
            "territory_codes": [
                *CODES,
                *[(5 + n, f"00000100001{n}", name) for n, name in enumerate("DDFG")],
            ],
            "emission_cube": [
                *TOTALS,
                make_cube_row(4, "D", [1]),
                make_cube_row(5, "F", [1], "Norr"),
                make_cube_row(6, "H", [1]),
            ],
        },
        [
            ("D", "ambiguous", 2, 1, REGION, REGION),
            ("Ek", "no_region", 1, 1, None, REGION),
            ("F", "region_differs", 1, 1, REGION, "Norr"),
            ("G", "not_in_inventory", 1, 0, REGION, None),
            ("H", "not_in_registry", 0, 1, None, REGION),
        ],
    ),
    "source_join_coverage": (
        {
            "territory_codes": CODES,
            "ev_shares": list(enumerate(["Ale", "Ale", "Bo ", None])),
            "car_registrations": [(1, "Bo "), (2, REGION)],
            "climate_plans": [(1, "Ales kommun"), (2, "Eks")],
            "council_rule": [(1, "Ales kommun"), (2, "Eks")],
            "bicycle_lanes": [(1, 3, "Ale"), (2, 4, "Bo")],
            "territory_lists": [
                (1, "population", "000001000001 Ale", "5"),
                (2, "procurement_evidence", "Bo stad", ""),
            ],
        },
        [
            ("ev_shares", 4, 1, 2, 1, 1, 2),
            ("car_registrations", 2, 0, 1, 1, 0, 2),
            ("climate_plans", 2, 0, 1, 1, 0, 2),
            ("council_rule", 2, 0, 2, 0, 0, 1),
            ("bicycle_lanes", 1, 0, 1, 0, 0, 2),
            ("population", 1, 0, 1, 0, 0, 2),
            ("procurement_evidence", 1, 0, 0, 1, 0, 3),
            *[
                (name, 0, 0, 0, 0, 0, 3)
                for name in (
                    "procurement_survey",
                    "consumption_municipal",
                    "charger_files",
                )
            ],
        ],
    ),
    "numeric_cell_profile": (
        {
            "bicycle_lanes": [
                (row_id, 4, "Ale", cell)
                for row_id, cell in enumerate(
                    [
                        None,
                        "\t",
                        " 1.5",
                        "2e1",
                        "1 000",
                        "-",
                        "–",
                        "1\xa0000",
                        "1,5",
                        "inf",
                    ]
                )
            ]
        },
        [
            ("bicycle_lanes", "private_m", 1, 1, 2, 1, 2, 3, 21.5, 1021.5),
            *[
                make_expected_profile("bicycle_lanes", column, 10)
                for column in ("municipal_m", "state_m")
            ],
            *[
                make_expected_profile("car_registrations", name, 0)
                for name in "petrol diesel electric plug_in total_cars".split()
            ],
            *[
                make_expected_profile("emission_cube", f"y{year}", 0)
                for year in INVENTORY_YEARS
            ],
        ],
    ),
    "indicator_correlations": (
        {
            "territory_codes": CODES,
            "territory_lists": [
                (row_id, list_name, name, cell)
                for start_id, list_name, cells in [
                    (0, "consumption_municipal", ["1000", "2000", "6000"]),
                    (3, "procurement_evidence", ["", "", "link"]),
                ]
                for row_id, (name, cell) in enumerate(
                    zip(["Ale", "Bo", "Ek"], cells), start=start_id
                )
            ],
        },
        [
            # Pearson: scores 0, 0, 2 vs. 1, 2, 6 tonnes. Spearman: ranks 1.5, 1.5, 3 vs. 1, 2, 3.
            (
                "procurementScore",
                "totalConsumptionEmission",
                3,
                6 / (8 / 3 * 14) ** 0.5,
                1.5 / (1.5 * 2) ** 0.5,
            ),
            *[
                (*pair, 0, None, None)
                for pair in list(combinations(INDICATORS, 2))[:-1]
            ],
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    runs = {
        job: (job, write_tables(tmp_path_factory.mktemp(job), **tables))
        for job, (tables, _) in CASES.items()
    }
    with started(spark, runs) as futures:
        yield futures


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(job, results):
    assert_same_rows(results[job].result(), CASES[job][1])
