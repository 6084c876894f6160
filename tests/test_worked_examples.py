"""Jobs on a few made-up rows, against results that were worked out by hand."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from statpanel import domain
from statpanel.catalog import JOBS
from statpanel.domain import ALL_RACES, BLACK, NATIONAL, OTHER_RACES, WHITE
from tests.building import (
    COVERAGE_HEADER,
    make_county_row,
    day,
    append_source_rows,
    payload,
    make_report,
)
from tests.comparing import assert_rows

COUNTS = domain.MEDICAID_COUNT_REPORT
RATES = domain.UNINSURED_RATE_REPORT


def make_race_row(
    state: str, year: int, group: str, rate: str | None, **cells: object
) -> dict:
    place = {
        "state": state,
        "name": {"01": "North", "02": "South", "03": "East"}[state],
    }
    return {**place, "data_year": year, "race_desc": group, "pctui_pt": rate, **cells}


def make_race_count_rows(year: int, *counts: object) -> list[dict]:
    groups = zip([ALL_RACES, WHITE, BLACK, OTHER_RACES], counts, strict=False)
    return [
        make_race_row("01", year, group, None, nui_pt=str(count))
        for group, count in groups
    ]


def make_coverage_row(
    location: str | None, year: int, uninsured: str, **cells: str
) -> dict:
    return {"location": location, "data_year": year, "uninsured": uninsured, **cells}


TABLES = {
    "county_rows": [
        make_county_row("01001", 2008, 10, nui_pt="100"),
        make_county_row("01001", 2009, 99, fetched_at=day(-9)),
        make_county_row("01001", 2009, "99.0", fetched_at=day(-8)),
        make_county_row("01001", 2009, 12),
        make_county_row("01001", 2010, "N/A"),
        make_county_row("01001", 2012, 18),
        make_county_row("01002", 2008, 20, nui_pt="300"),
        make_county_row("01003", 2008, 20, nui_pt="1,000"),
        make_county_row("02001", 2008, 50, nui_pt="50"),
    ],
    "race_rows": [
        make_race_row("01", 2008, ALL_RACES, "25", fetched_at=datetime(2016, 1, 1)),
        make_race_row("01", 2008, ALL_RACES, "20", nui_pt="450"),
        make_race_row("01", 2018, ALL_RACES, "10"),
        make_race_row("02", 2008, ALL_RACES, "20.1"),
        make_race_row("02", 2018, ALL_RACES, "10.1"),
        make_race_row("03", 2008, ALL_RACES, "5"),
        make_race_row("03", 2018, ALL_RACES, "6"),
        *(
            make_race_row("01", year, WHITE, rate)
            for year, rate in enumerate(["N/A", "4", "0"], 2008)
        ),
        *(
            make_race_row("01", year, BLACK, rate)
            for year, rate in enumerate(["9", "10", "5"], 2008)
        ),
    ],
    "race_count_rows": [
        *make_race_count_rows(2008, 10, 4, 4, 4),
        *make_race_count_rows(2009, 10, 5, 4, "4.0"),
        *make_race_count_rows(2010, 10, 4, 4, -1),
        *make_race_count_rows(2011, 10, 5, 5),
        *make_race_count_rows(2012, 10, 2**63 - 1, 1, 0),
    ],
    "policy_rows": [
        {"location": location, "expanded_medicaid": flag}
        for location, flag in [
            ("North", "Yes"),
            ("East", "Yes"),
            ("South", "yes"),
            ("West", "No"),
        ]
    ],
    "coverage_rows": [
        make_coverage_row(NATIONAL, 2008, "0.5"),
        make_coverage_row("North", 2008, "0.2"),
        make_coverage_row("East", 2008, "0.4"),
        make_coverage_row("West", 2008, "0.3"),
        make_coverage_row(
            "North", 2010, "0.1", non_group=".1", medicare=".2", military="<.01"
        ),
        make_coverage_row("East", 2010, "0.1"),
        make_coverage_row("West", 2010, "0.25"),
        make_coverage_row(None, 2010, "0.9"),
    ],
    "income_rows": [
        {"location": "North", "under_100": "0.1"},
        {"location": "East", "under_100": "0.5", "from_400": "12%"},
    ],
    "age_rows": [
        {"location": "North", "report": name}
        | dict(
            zip(
                [f"y{y}__{g}" for y in (2009, 2010) for g in domain.AGE_GROUPS],
                cells.split(),
            )
        )
        for name, cells in [
            (COUNTS, "500 300 900 500 300 1000"),
            (RATES, ".2 .1 .2 .2 .1 .05"),
        ]
    ],
    "limit_rows": [
        {
            "location": "North",
            "may_2003": "0.5",
            "january_2009": "1",
            "december_2009": "1.0",
        }
        | {
            "january_2011": "N/A",
            "january_2012": "1",
            "january_2013": "1.4",
            "january_2014": "1",
        }
    ],
    "api_payloads": [
        payload(
            "age",
            [
                ["state", "AGE_DESC", "time", "NUI_PT", "PCTUI_PT"],
                ["01", "Under 19", "2018", "7.5", " 12.5"],
                ["01", "Under 19", "2018.0", "8"],
            ],
            payload_id=1,
        )
    ],
    "report_files": [
        make_report(
            domain.POLICY_FILE,
            [
                list("abcdef"),
                [NATIONAL, "", 9],
                ["North", "N/A", "1,204", "5.0", 2.5],
                ["Notes"],
            ],
            file_id=1,
        ),
        make_report(
            f"{RATES}.csv",
            [
                ["2009__Total", "Location", "2008__Children 0-18", "2008__Total"],
                [0.1, NATIONAL],
                ["N/A", "North", "n/a", 0.25],
            ],
            file_id=2,
        ),
        make_report(
            "coverage_by_state_2008.csv",
            [
                COVERAGE_HEADER,
                ["North", *[""] * 5, ".20"],
                ["East", 0.5, *[""] * 4, 0.3],
                ["Isle"],
            ],
            file_id=3,
        ),
        make_report(
            "coverage_by_state_2009.csv", [["Total", "Location", "Margin"]], file_id=4
        ),
    ],
}

# For each job: a condition that picks the rows to look at, and those rows.
EXPECTED = {
    "policy_dimension": (
        "true",
        [(1, "North", "0", 0, 5, 0, 0), (1, "Notes", "0", 0, 0, 0, 0)],
    ),
    "state_age_panel": ("true", [(1, RATES, "North", 2008, None, None, 0.25)]),
    "age_estimates": (
        "true",
        [
            (1, None, None, None, 12.5, None, "Under 19", 2018, "01"),
            (1, None, None, 8, None, None, "Under 19", 2018, "01"),
        ],
    ),
    "scan_compound_report": (
        "true",
        [
            (2, 1, NATIONAL, 2009, None, None, 0.1),
            (2, 2, "North", 2008, None, None, 0.25),
        ],
    ),
    "coverage_release_diff": (
        "data_year = 2008",
        [
            ("East", 2008, "changed", "employer,uninsured"),
            ("West", 2008, "removed", None),
            ("Isle", 2008, "added", None),
        ],
    ),
    "overall_trend_as_of": (
        "true",
        [
            (date(year, 1, 1), "01", 2008, "North", 0.25, 0.2, True)
            for year in (2018, 2020)
        ],
    ),
    "county_revision_history": (
        "data_year = 2009",
        [
            ("01001", 2009, 1, None, 99.0, day(-9), day(0)),
            ("01001", 2009, 2, None, 12.0, day(0), None),
        ],
    ),
    "repeated_estimates": (
        "true",
        [(1, "age", "01", None, "Under 19", 2018, 2, True, 1, None)],
    ),
    "report_frame_audit": ("file_id = 1", [(1, 6, 3, 1, 0, 1, 0, 0, False)]),
    "header_drift": ("true", [(4, "coverage_by_state_.csv", 1, 7, True)]),
    "download_findings": (
        "input_id < 4",
        [
            *(
                (1, "payload", 1, "absent", None, x, None)
                for x in ("NAME", "STABREV", "AGECAT")
            ),
            (1, "report", 1, "junk", 2, "c", "1,204"),
            (1, "report", 2, "junk", 2, "2008__Children 0-18", "n/a"),
        ],
    ),
    "age_total_check": (
        "true",
        [
            ("North", COUNTS, 2010, 500.0, 300.0, 1000.0),
            ("North", RATES, 2010, 0.2, 0.1, 0.05),
        ],
    ),
    "race_total_check": (
        "true",
        [
            ("01", 2009, 10, 13, 3, "over"),
            ("01", 2010, 10, 7, -3, "under"),
            ("01", 2011, 10, None, None, "incomplete"),
            ("01", 2012, 10, None, None, "incomplete"),
        ],
    ),
    "national_vs_state_mean": (
        "data_year = 2008 AND source != 'medicaid'",
        [
            (2008, "uninsured", 0.5, 3, 0.3, 0.2, 0.4, 0.2),
            (2008, "employer", None, 0, *[None] * 4),
        ],
    ),
    "county_state_reconciliation": (
        "data_year = 2008",
        [
            ("01", 2008, 3, 1, 400, 450, -50),
            ("02", 2008, 1, 0, 50, None, None),
            ("03", 2008, 0, 0, None, None, None),
        ],
    ),
    "county_panel_gaps": (
        "geoid = '01001'",
        [("01001", 2010, 2011, 1), ("01001", 2013, 2018, 6)],
    ),
    "unmatched_locations": (
        "true",
        [
            ("coverage_rows", "West", 2, True, False),
            ("coverage_rows", None, 1, False, False),
        ],
    ),
    "state_change_ranking": (
        "true",
        [
            ("01", "North", 20.0, 10.0, -10.0, 1, 1),
            ("02", "South", 20.1, 10.1, -10.0, 1, 1),
            ("03", "East", 5.0, 6.0, 1.0, 3, 2),
        ],
    ),
    "race_gap_trend": (
        "true",
        [
            ("01", 2009, 4.0, 10.0, 6.0, 2.5, 0.0),
            ("01", 2010, 0.0, 5.0, 5.0, None, -1.0),
        ],
    ),
    "eligibility_spells": (
        "true",
        [
            ("North", 2009, 2012, 3, 1.0, None),
            ("North", 2013, 2013, 1, 1.4, 0.4),
            ("North", 2014, 2014, 1, 1.0, -0.4),
        ],
    ),
    "state_year_profile": (
        "location = 'North'",
        [
            ("North", 2008, None, 0.2, "Yes", None, None, "01", 0.2),
            ("North", 2010, None, 0.1, "Yes", 0.1, 1.0, None, None),
        ],
    ),
    "expansion_cohort_trend": (
        "expanded_medicaid = 'Yes'",
        [
            ("Yes", 2008, "Uninsured", 2, 0.3, 0.3),
            ("Yes", 2010, "Uninsured", 2, 0.1, 0.1),
            ("Yes", 2010, "Other", 1, 0.3, 0.3),
        ],
    ),
    "expansion_effect": ("true", [("uninsured", 2010, 2, 1, -0.2, -0.05, -0.15, None)]),
    "income_band_spread": ("true", [("Yes", "under_100", 2, 0.1, 0.2, 0.3, 0.4, 0.5)]),
    "county_map_classes": (
        "data_year = 2008",
        [
            ("01001", 2008, 10.0, 0, 1),
            ("01002", 2008, 20.0, 1, 2),
            ("01003", 2008, 20.0, 1, 2),
            ("02001", 2008, 50.0, 3, 4),
        ],
    ),
    "top_counties_per_state": (
        "state = '01' AND data_year = 2008",
        [
            ("01", 2008, place, geoid, f"County {geoid}", rate, 3)
            for place, geoid, rate in [
                (1, "01002", 20.0),
                (2, "01003", 20.0),
                (3, "01001", 10.0),
            ]
        ],
    ),
    "county_spread_by_state": (
        "state = '01' AND data_year < 2010",
        [("01", 2008, 3, 20.0, 40 / 300, 20.0), ("01", 2009, 1, 12.0, 0.0, None)],
    ),
    "uninsured_rollup": (
        "level != 'cohort'",
        [
            (2008, "state", "Yes", "01", 2, 400, 2500.0, 0.16),
            (2008, "state", "Unknown", "02", 1, 50, 100.0, 0.5),
            (2008, "all", "ALL", "ALL", 3, 450, 2600.0, 450 / 2600),
        ],
    ),
    "county_limit_in_force": (
        "geoid LIKE '%001' AND data_year IN (2008, 2010)",
        [
            ("01001", 2008, "01", 10.0, 2003, 0.5),
            ("01001", 2010, "01", None, 2010, 1.0),
            ("02001", 2008, "02", 50.0, None, None),
        ],
    ),
    "county_year_over_year": (
        "data_year > 2008",
        [("01001", 2009, 12.0, 2.0, 2, 11.0), ("01001", 2012, 18.0, None, 1, 18.0)],
    ),
    "fill_county_gaps": (
        "filled",
        [("01001", 2010, 14.0, True), ("01001", 2011, 16.0, True)],
    ),
    "county_trend_lines": ("true", [("01001", 3, 2.0, 10.0, 0.0)]),
    "limit_coverage_regression": ("true", [("uninsured", 1, 1, None, None)]),
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    """All comparisons, run a few at a time, as one small job leaves cores idle."""
    source = append_source_rows(tmp_path_factory.mktemp("worked"), **TABLES)

    def compare(job) -> None:
        condition, rows = EXPECTED[job.__name__]
        assert_rows(job(spark, source).filter(condition), rows)

    with ThreadPoolExecutor(4) as pool:
        return {
            job.__name__: pool.submit(compare, job)
            for job in JOBS
            if job.__name__ in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_a_job_returns_the_rows_worked_out_by_hand(comparisons, name):
    comparisons[name].result()
