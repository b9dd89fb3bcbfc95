import random
from datetime import date
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, struct

from tests.support import at
from tonnewise.functions import names, text
from tonnewise.functions.instants import utc_day, utc_quarter
from tonnewise.functions.json_text import is_json_object
from tonnewise.functions.numbers import (
    finite_or_null,
    number,
    round_exactly,
    round_scaled,
)
from tonnewise.settings import SWEDISH_NAMING


@pytest.fixture
def apply(frame):
    """Return a function that evaluates an expression over column ``x`` and maps each input to its result."""

    def evaluate(expression, inputs, data_type="string"):
        rows = (
            frame(f"x {data_type}", [(value,) for value in inputs])
            .select(expression)
            .collect()
        )
        return dict(zip(inputs, (row[0] for row in rows)))

    return evaluate


def test_number_parses_only_finite_decimal_strings(apply):
    valid = {
        "12": 12.0,
        "-0.5": -0.5,
        "+3.": 3.0,
        ".25": 0.25,
        "1E+3": 1000.0,
        "007": 7.0,
        "\xa0 4\t\u3000": 4.0,
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        "–",
        ".",
        "..",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1e",
        "12f",
        "1d",
        "0x1p3",
        "12,5",
    ]
    invalid += [
        "1 204",
        "1.2.3",
        "1-2",
        "<0.5",
        "٣",
        "1٣1",
        "\x1f5",
        "5\x00",
        "--1",
        "1_0",
    ]
    assert apply(number("x"), [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_number_parsing_options(apply):
    inputs = ["41 250 000", "1\xa0000", "-", "x", None]
    assert list(apply(number("x", ignore_spaces=True), inputs).values()) == [
        41250000.0,
        None,
        None,
        None,
        None,
    ]
    assert list(apply(number("x", dash_is_zero=True), inputs).values()) == [
        None,
        None,
        0.0,
        None,
        None,
    ]
    assert list(apply(number("x", on_junk="zero"), inputs).values()) == [0.0] * 5
    strict_expr = number("x", dash_is_zero=True, on_junk="fail")
    assert apply(strict_expr, ["2", "-", None]) == {"2": 2.0, "-": 0.0, None: None}
    with pytest.raises(Exception, match="Not a number: x"):
        apply(strict_expr, ["x"])


def test_finite_or_null_keeps_only_finite_values(apply):
    values = [1e308, -5e-324, 0.1, float("inf"), float("-inf"), float("nan"), None]
    assert list(apply(finite_or_null("x"), values, "double").values()) == [
        *values[:3],
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("decimals", [-1, 0, 2, 3, 13])
def test_round_exactly_matches_python_and_round_scaled_matches_numpy(apply, decimals):
    rng = random.Random(decimals)
    halfway_values = [
        float(f"{rng.randrange(-(10**7), 10**7)}5e{-decimals - 1}") for _ in range(2000)
    ]
    random_values = [rng.gauss(0, 1e4) for _ in range(200)]
    values = [
        2.675,
        2.665,
        0.125,
        0.375,
        0.005,
        1e15 + 0.125,
        1e20,
        *halfway_values,
        *random_values,
    ]
    assert apply(round_exactly(col("x"), decimals), values, "double") == {
        x: round(x, decimals) for x in values
    }
    assert apply(round_scaled(col("x"), decimals), values, "double") == {
        x: np.round(x, decimals) for x in values
    }


def test_trim_strips_only_unicode_whitespace(apply):
    cases = {"\t\xa0 a b \n": "a b", "\u200ba": "\u200ba", "\x85": "", None: None}
    assert apply(text.trim("x"), list(cases)) == cases


def test_title_case_capitalizes_after_every_non_letter(apply):
    cases = {
        "NEDRE BO-EK": "Nedre Bo-Ek",
        "ÅS 2B O'NÄS": "Ås 2B O'Näs",
        "O\u0308ST": "O\u0308St",
        "": "",
        None: None,
    }
    assert apply(text.title_case("x"), list(cases)) == cases


def test_name_suffix_is_lowercased_only_for_regions(apply):
    inputs = [" VÄSTRA GÖTALANDS LÄN ", "LÄN BY"]
    region, municipality = (
        apply(names.normalize_upper_case_name("x", lit(is_region)), inputs)
        for is_region in (True, False)
    )
    assert list(region.values()) == ["Västra Götalands län", "Län By"]
    assert list(municipality.values()) == ["Västra Götalands Län", "Län By"]


def test_name_normalization_rules_differ(apply):
    is_protected = names.stem("x").isin("Borås", "Hofors")
    aliases = SWEDISH_NAMING.aliases
    normalized_names = array(
        names.normalize_official_name("x", is_protected, aliases),
        names.normalize_genitive_name("x", is_protected, aliases),
        names.strip_final_suffix("x"),
        names.search_key("x"),
    )
    cases = {
        "Borås stad": ["Borås", "Borås", "Borå", "Borå"],
        "Hofors kommun": ["Hofors", "Hofors", "Hofor", "Hofor"],
        "Lunds": ["Lunds", "Lund", "Lunds", "Lunds"],
        "Stockholms stad": ["Stockholm"] * 4,
        "Upplands Väsby kommun": ["Upplands Väsby"] * 4,
        "Falu kommun": ["Falun", "Falun", "Falu", "Falu"],
        "Lunds stadsnät": ["Lundsnät", "Lundssnät", "Lunds stadsnät", "Lunds stadsnät"],
        "Lunds Municipality": ["Lunds Municipality"] * 3 + ["Lunds"],
    }
    assert apply(normalized_names, list(cases)) == cases


def test_strip_code_prefix_requires_whitespace_after_code(apply):
    cases = {
        "0114 Upplands Väsby": "Upplands Väsby",
        "0114\xa0Ale": "Ale",
        "0114-Ale": "0114-Ale",
        "Ale": "Ale",
    }
    assert apply(names.strip_code_prefix("x", 4), list(cases)) == cases


def test_replace_values_replaces_only_exact_matches(apply):
    cases = {"Malung": "Malung-Sälen", "Malungsfors": "Malungsfors", None: None}
    assert (
        apply(text.replace_values("x", SWEDISH_NAMING.old_spellings), list(cases))
        == cases
    )
    assert apply(text.replace_values("x", {}), ["Malung"]) == {"Malung": "Malung"}


def test_split_comma_separated_preserves_order_and_duplicates(apply):
    items = apply(
        text.split_comma_separated("x", lit(None), lit("M")), ["SD, M,,KD,,, L", None]
    )
    assert list(items.values()) == [["SD", "M", "KD", "L", "M"], ["M"]]


def test_build_file_url_percent_encodes_file_names(apply):
    file_names = ["".join(map(chr, range(32, 127))), "Håbo_vapen_🌍.svg", "%2F%7E%20"]
    expected = {name: "b/" + quote(name) for name in file_names} | {None: None}
    assert apply(text.build_file_url("b/", "x"), list(expected)) == expected


def test_is_json_object_accepts_only_a_single_well_formed_object(apply):
    valid = [
        "{}",
        ' {"å": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"search":[],"_end":true}',
        '{"_end":{}}',
    ]
    # Synthetic, intentionally invalid inputs.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} x",
        "{},{}",
        "{}]",
        '{"a": 1',
        '{"a": [1,]}',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": "\n"}',
        r'{"a": "\x"}',
        "<html></html>",
        '{"search":[]},{"_end":true}] junk',
    ]
    assert apply(is_json_object("x"), valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_day_and_quarter_are_computed_in_utc(apply):
    cases = {
        at("2026-06-30T23:59:59.999999"): (date(2026, 6, 30), "2026Q2"),
        at("2026-07-01"): (date(2026, 7, 1), "2026Q3"),
        at("1969-12-31T23:00:00"): (date(1969, 12, 31), "1969Q4"),
    }
    assert (
        apply(struct(utc_day("x"), utc_quarter("x")), list(cases), "timestamp") == cases
    )
