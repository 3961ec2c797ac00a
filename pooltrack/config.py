"""Run parameters shared by the report plans.

Donor, year, list names and note rules are arguments rather than literals,
so one code path serves any donor and any year.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime


@dataclass(frozen=True)
class NoteRule:
    """A crosswalk note: ``note`` applies when the rule matches a row.

    ``fund_pattern`` matches the joined fund names (case-sensitive regex);
    ``countries`` matches the country exactly. Later rules win.
    """

    note: str
    countries: tuple[str, ...] = ()
    fund_pattern: str | None = None


# Markers in a fund name that denote a regional rather than a country fund.
REGIONAL_MARKERS = ("RhPF", "ESAHF", "AP-RHPF")


@dataclass(frozen=True)
class RunConfig:
    donor: str = "Arvenia"                   # donor spelling in the contribution feed
    global_donor: str = "Republic of Arvenia"  # donor spelling in the global-fund feed
    year: int = 2026
    list_1: str = "Framework Memorandum"
    list_2: str = "Second Tranche Notice"
    placeholder_list: str = "Second Tranche Notice"
    country_mechanism: str = "CBPF"
    global_mechanism: str = "CERF"
    country_slice_prefix: str = "CBPF_"
    global_slice_prefix: str = "CERF_"
    label_width: int = 31
    top_k: int = 20
    total_label: str = "TOTAL"
    regional_markers: tuple[str, ...] = REGIONAL_MARKERS
    # Ordered from lowest to highest precedence: the last matching rule wins.
    note_rules: tuple[NoteRule, ...] = (
        NoteRule("Listed in Second Tranche Notice; not matched to contribution data.",
                 countries=("Mossgard", "Nerith", "Orlaine")),
        NoteRule("Listed as Velmarra in Second Tranche Notice.", countries=("Tamaris",)),
        NoteRule("Regional pooled fund.", fund_pattern="RhPF|ESAHF|AP-RHPF"),
    )
    years: tuple[int, ...] = tuple(range(2018, 2027))
    run_time: datetime | None = None  # None: the clock when the report is made
    project_source: str = "projects"
    contribution_source: str = "contributions"

    def run_stamp(self) -> str:
        return (self.run_time or datetime.now()).strftime("%Y-%m-%d %H:%M:%S")

    def with_year(self, year: int) -> "RunConfig":
        return replace(self, year=year)


DEFAULT_CONFIG = RunConfig()
