"""Generate a small source dataset with a high density of edge cases and malformed data.

All data is synthetic, including the malformed JSON and invalid cells. Key cardinality is low, so
ties, duplicates and revisions are common.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from statpanel import domain
from tests.building import (
    AGE_COLUMNS,
    COUNTY_HEADER,
    COVERAGE_HEADER,
    LIMIT_COLUMNS,
    RACE_HEADER,
    csv_line,
    append_source_rows,
)

STATES = [
    "New Mexico",
    "Massachusetts",
    'Upper "Vale", East',
    "Île Verte",
    "Northland",
    "Lakeland",
]
LOCATIONS = [
    *STATES,
    *STATES,
    domain.NATIONAL,
    domain.NATIONAL,
    "northland ",
    "0",
    "",
    None,
]
CODES = ["01", "02", "03", "04", "05", "06", "07", "7"]
RACES = [domain.ALL_RACES, domain.ALL_RACES, domain.WHITE, domain.BLACK, "all races"]
YEARS = [2007, *domain.COVERAGE_YEARS, 2008, 2018, 2020]
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "N/A",
        " N/A ",
        "NaN",
        "n/a",
        "<.01",
        " <.01",
        "1,204",
        "12.5%",
        "1e3",
        "2d",
    ),
    *(
        "Infinity",
        "0x1F",
        "1.2.3",
        ".",
        "-",
        "\t7",
        "١٢",
        "0",
        "-0.0",
        "+3",
        "5.",
        ".25",
        " 8 ",
    ),
    *("-1.0", "104.5", "1200.0", "0012", ".0"),
]
# Includes a timestamp in the US daylight saving time gap.
TIMES = [
    datetime(2015, 12, 31, 23, 59, 59, 999999),
    datetime(2016, 1, 1),
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 3, 11, 3, 15),
    datetime(2018, 3, 12),
    datetime(2021, 2, 1),
]


class _RowGenerator(Random):
    def cell(self, low: float, high: float, digits: int | None) -> str | None:
        if self.random() < 0.15:
            return self.choice(EDGE_CASE_CELLS)
        return str(round(self.uniform(low, high), digits))

    def shares(self, names: list[str] | tuple[str, ...]) -> dict:
        return {name: self.cell(0.16, 0.173, 3) for name in names}

    def landed(self, count: int, row_factory) -> list[dict]:
        """Generate shuffled rows with IDs and timestamps, and duplicate 10% of them."""
        rows = [
            {"row_id": i, "fetched_at": self.choice(TIMES), **row_factory()}
            for i in range(count)
        ]
        for row in rows:
            row["loaded_at"] = row["fetched_at"] + timedelta(
                hours=self.choice([1, 23.5, 24, 24.5])
            )
        return self.sample(rows, len(rows)) + self.sample(rows, len(rows) // 10)

    def estimate(self) -> dict:
        return {
            "stabrev": self.choice(["NL", "", None]),
            "nui_pt": self.cell(0, 50, None),
            "pctui_pt": self.cell(8, 14, None),
            "data_year": self.choice(YEARS),
            "state": self.choice(CODES),
        }

    def county_row(self) -> dict:
        row = self.estimate() | {
            "county": self.choice(["001", "002", "003", "004", "005", "006"])
        }
        names = [
            'A "B", C, D',
            " padded ",
            "back\\slash\\",
            "two\nlines",
            "c\r\nd",
            "e\rf",
            "Ö, ZZ",
        ]
        geoid = self.choice([row["state"]] * 9 + ["01"]) + row["county"]
        return row | {
            "geoid": geoid,
            "name": self.choice([*names, "#1", '"', "", "  ", None]),
        }

    def race_row(self) -> dict:
        row = self.estimate() | {"racecat": "0", "race_desc": self.choice(RACES)}
        state_name = STATES[CODES.index(row["state"]) % len(STATES)]
        return row | {
            "name": self.choice(
                [state_name] * 8 + [f"{state_name} {row['state']}", "", None]
            )
        }

    def race_count_row(self) -> dict:
        group = self.choice([domain.ALL_RACES, *domain.RACE_GROUPS, "all races"])
        typical_count = (
            self.cell(28, 32, None)
            if group == domain.ALL_RACES
            else self.cell(8, 12, None)
        )
        boundary_values = [str(2**63 - 1), str(-(2**63)), str(2**63)]
        count = self.choice([typical_count] * 20 + boundary_values)
        return self.estimate() | {"race_desc": group, "nui_pt": count}

    def policy_row(self) -> dict:
        location = self.choice(LOCATIONS)
        flag = (
            "Yes"
            if location in STATES[:3]
            else "No" if location in STATES[3:5] else None
        )
        counts = {name: self.cell(0, 900, None) for name in domain.POLICY_COUNTS}
        fallback_flag = self.choice([None, "yes"]) if flag is None else None
        return {
            "location": location,
            "expanded_medicaid": flag or fallback_flag,
            **counts,
        }

    def wide_row(
        self, measures: list[str] | tuple[str, ...], **extra_columns: object
    ) -> dict:
        return {
            "location": self.choice(LOCATIONS),
            **self.shares(measures),
            **extra_columns,
        }

    def disturbed(self, header: list[str]) -> list[str]:
        """Simulate schema drift by occasionally reordering, dropping, adding or duplicating columns."""
        header = list(header)
        match self.randrange(8):
            case 0:
                self.shuffle(header)
            case 1:
                header.remove(self.choice(header))
            case 2:
                header.insert(
                    1, self.choice(["Margin", "", "2020__Total", "July 2015", *header])
                )
        return header

    def ragged(self, cells: list) -> list:
        return self.choice([cells] * 12 + [cells[:1], cells[:-2], [*cells, "surplus"]])

    def payload(self, payload_id: int) -> dict:
        dataset = self.choice(["race", "race", "county", "county", "age"])
        age_header = [name.replace("RACE", "AGE") for name in RACE_HEADER]
        header = self.disturbed(
            {"race": RACE_HEADER, "age": age_header, "county": COUNTY_HEADER}[dataset]
        )
        records = [header]
        for _ in range(self.choice([0, 5, 30])):
            row = self.county_row() if dataset == "county" else self.race_row()
            row["time"] = self.choice(
                ["2018", " 2018.0", "2018", "2008", "2017.5", "N/A"]
            )
            records.append(self.ragged([row.get(name.lower(), "x") for name in header]))
        body = json.dumps(
            records, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed_bodies = [
            body[:-5],
            body + "x",
            "[]",
            "[null]",
            '[["a"],[1]]',
            '{"error":"x"}',
            "",
            None,
        ]
        return {
            "payload_id": payload_id,
            "batch_id": self.choice([1, 2, 3]),
            "dataset": dataset,
            "request_year": self.choice([2018, 2018, 2019, None]),
            "fetched_at": self.choice(TIMES),
            "http_status": self.choice([200] * 8 + [503, None]),
            "body": body if self.random() < 0.8 else self.choice(malformed_bodies),
        }

    def content(self, file_name: str) -> str:
        groups = domain.AGE_GROUP_HEADERS.values()
        headers = {
            domain.POLICY_FILE: [
                "Location",
                "Adopted?",
                "All",
                "Expansion",
                "New, ly",
                "Old",
            ],
            domain.INCOME_FILE: [
                "Location",
                *domain.INCOME_BAND_HEADERS.values(),
                "Total",
            ],
            domain.LIMITS_FILE: [
                "Location",
                "May 2003",
                "January 2009",
                "December 2009",
                "Notes",
            ],
        } | dict.fromkeys(
            domain.AGE_FILES,
            ["Location", *(f"{y}__{g}" for y in (2008, 2009) for g in groups)],
        )
        header = self.disturbed(headers.get(file_name, COVERAGE_HEADER))
        records = [header]
        for _ in range(self.choice([3, 8, 8, 52, 55])):
            cells = {
                "Location": self.choice(LOCATIONS),
                "Adopted?": self.choice(["Yes", "No", ""]),
            }
            cells["Military"] = self.choice(["<.01", "0.02", "0.02"])
            records.append(
                self.ragged([cells.get(name, self.cell(0, 1, 1)) for name in header])
            )
        lines = [csv_line(record, quote_all=self.random() < 0.5) for record in records]
        lines.insert(self.randrange(len(lines)), self.choice(["", "   "]))
        preamble = self.choice([["\N{BYTE ORDER MARK}Title", "Timeframe"], ["", ""]])
        return self.choice(["\n", "\r\n"]).join(
            [*preamble, *lines, "", "Notes", '"See, also"']
        )

    def reports(self) -> list[dict]:
        unexpected_files = [
            "coverage_by_state_2020.csv",
            "coverage_by_state_2018 (1).csv",
            "../odd:name",
        ]
        names = [
            *domain.EXPECTED_FILES,
            *unexpected_files,
            "coverage_by_state_2019.csv",
        ]
        report_files = [
            (batch_id, name, self.content(name))
            for batch_id in (1, 2)
            for name in names
        ]
        invalid_contents = [
            None,
            "",
            "<html>Not ready</html>\n",
            "a\nb\nLocation,Total\n",
        ]
        report_files += [(4, name, self.choice(invalid_contents)) for name in names]
        return [
            {"file_id": i, "batch_id": batch_id, "file_name": name, "content": content}
            | {"fetched_at": self.choice(TIMES)}
            for i, (batch_id, name, content) in enumerate(report_files)
        ]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all ten source tables, keyed by table name."""
    generator = _RowGenerator(seed)
    payloads = [generator.payload(payload_id) for payload_id in range(60)]
    duplicates = [
        row | {"payload_id": 100 + i}
        for i, row in enumerate(generator.choices(payloads, k=12))
    ]
    coverage_columns = (*domain.SHARES, "total")
    return {
        "api_payloads": payloads + duplicates,
        "report_files": generator.reports(),
        "county_rows": generator.landed(1200, generator.county_row),
        "race_rows": generator.landed(600, generator.race_row),
        "policy_rows": generator.landed(40, generator.policy_row),
        "coverage_rows": generator.landed(
            300,
            lambda: generator.wide_row(
                coverage_columns, data_year=generator.choice(YEARS)
            ),
        ),
        "income_rows": generator.landed(
            30, lambda: generator.wide_row((*domain.INCOME_BANDS, "total"))
        ),
        "age_rows": generator.landed(
            60,
            lambda: generator.wide_row(
                AGE_COLUMNS, report=generator.choice(domain.AGE_REPORTS)
            ),
        ),
        "limit_rows": generator.landed(25, lambda: generator.wide_row(LIMIT_COLUMNS)),
        "race_count_rows": generator.landed(1500, generator.race_count_row),
    }


def write_edge_case_source(folder: Path, seed: int = 0) -> str:
    """Write the edge-case tables to ``folder`` and return its path."""
    return append_source_rows(folder, **generate_edge_case_rows(seed))
