"""Domain constants and job parameters. No value depends on the system clock."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Label that marks a subtotal row in the inventory (Swedish for "all").
ALL = "Alla"

MUNICIPAL = "municipal"
REGIONAL = "regional"
NATIONAL = "national"
LEVELS = (MUNICIPAL, REGIONAL, NATIONAL)

# Names of the country that the inventory covers.
COUNTRY = "Sverige"
COUNTRY_IN_ENGLISH = "Sweden"

# Typical year columns of the inventory and the rechargeable car share history. Jobs read whichever years are present.
INVENTORY_YEARS = (1990, 2000, 2005, 2010, 2015, 2020, 2021, 2022, 2023, 2024)
CAR_SHARE_YEARS = tuple(range(2015, 2025))

# Number of years between an inventory edition and its latest data year.
EDITION_LAG = 2


@dataclass(frozen=True)
class Horizon:
    """Year ranges and reduction rate used to compute an outlook.

    Attributes:
        cutoff_year: first year included in the trend fit.
        last_year: year whose value anchors the trend line; defaults to the latest year in the data.
        current_year: first year of the forecast and of the carbon budget.
        end_year: last year of the forecast and of the carbon budget.
        reduction_rate: fraction by which the emission allowance decreases each year.
        base_year: baseline year for the historical change.
    """

    cutoff_year: int = 2015
    last_year: int | None = None
    current_year: int = 2026
    end_year: int = 2050
    reduction_rate: float = 0.1172
    base_year: int = 2015

    def __post_init__(self) -> None:
        if not 0 <= self.reduction_rate <= 1:
            raise ValueError(
                f"reduction_rate must lie between 0 and 1, not {self.reduction_rate}"
            )
        if self.last_year is not None and self.last_year <= max(
            self.cutoff_year, self.base_year
        ):
            raise ValueError("last_year must come after cutoff_year and base_year")


@dataclass(frozen=True)
class Transport:
    """Parameters that select the car and charging statistics for a job.

    Attributes:
        charger_snapshot: snapshot date of the charging statistics.
        first_car_year: first year of the rechargeable car shares.
        registration_year: year of the car registration data. Earlier years use the stored shares.
        as_percent: whether to return shares as percentages instead of fractions.
    """

    charger_snapshot: date = date(2025, 12, 31)
    first_car_year: int = 2015
    registration_year: int = 2025
    as_percent: bool = True

    def __post_init__(self) -> None:
        if self.registration_year <= self.first_car_year:
            raise ValueError("registration_year must come after first_car_year")


@dataclass(frozen=True)
class NationalYears:
    """Inclusive year ranges to publish from the national accounts and the e-commerce sheet."""

    first_account_year: int = 1990
    last_account_year: int = 2024
    first_e_commerce_year: int = 2020
    last_e_commerce_year: int = 2025

    def __post_init__(self) -> None:
        if (
            self.last_account_year < self.first_account_year
            or self.last_e_commerce_year < self.first_e_commerce_year
        ):
            raise ValueError("a last national year must not come before the first")


@dataclass(frozen=True)
class Naming:
    """Registry code formats and normalization rules for municipality names.

    Attributes:
        region_code_width: length of a region code.
        municipality_code_width: length of a municipality code, including its region code prefix.
        aliases: registry spellings for official names that the suffix rules cannot normalize.
        old_spellings: replacements for outdated names in the bicycle lane statistics.
        protected_names: names whose trailing "s" is not a genitive suffix. If ``None``, derived from the registry.
    """

    region_code_width: int = 6
    municipality_code_width: int = 12
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "Trelu kommun": "Trelun",
            "Region Skarvlö (kommun)": "Skarvlö",
        }
    )
    old_spellings: Mapping[str, str] = field(
        default_factory=lambda: {
            "Molvang": "Molvang-Tälen",
            "Ovanlands-Brisby": "Ovanlands Brisby",
        }
    )
    protected_names: tuple[str, ...] | None = None


# Code widths and irregular names used in Sweden's official statistics.
SWEDISH_NAMING = Naming(
    region_code_width=2,
    municipality_code_width=4,
    aliases={"Falu kommun": "Falun", "Region Gotland (kommun)": "Gotland"},
    old_spellings={"Malung": "Malung-Sälen", "Upplands-Väsby": "Upplands Väsby"},
)

HORIZON = Horizon()
NAMING = Naming()
NATIONAL_YEARS = NationalYears()
ALL_NATIONAL_YEARS = NationalYears(0, 9999, 0, 9999)
TRANSPORT = Transport()
