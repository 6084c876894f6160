"""A small, complete download batch for tests. All locations and values are synthetic."""

from pathlib import Path

from statpanel import domain
from tests.building import (
    COUNTY_HEADER,
    COVERAGE_HEADER,
    RACE_HEADER,
    payload,
    make_report,
)


def make_complete_download(batch_id: int = 1) -> dict[str, list[dict]]:
    """Build payloads and reports for the nation and two states, one with a censored share."""
    race = [
        RACE_HEADER,
        ["New Mexico", "NM", "300", "23.5", "0", domain.ALL_RACES, "2008", "35"],
        ["New Mexico", "NM", "150", "11.1", "0", domain.ALL_RACES, "2018", "35"],
        ["New Mexico", "NM", "1,204", "6.2", "1", domain.WHITE, "2018", "35"],
        ["Northland", "NL", "90", "9.0", "0", domain.ALL_RACES, "2018", "01"],
    ]
    county = [
        COUNTY_HEADER,
        ["Lake County, NL", "01001", "NL", "8.0", "2018", "01", "001"],
        ["Isle County, NL", "01003", "NL", "N/A", "2018", "01", "003"],
    ]
    coverage = [
        COVERAGE_HEADER,
        [domain.NATIONAL, 0.5, 0.0625, 0.25, 0.03125, 0.03125, 0.125, 1],
        ["New Mexico", 0.5, 0.125, 0.25, "N/A", 0.0625, 0.0625, 1],
        ["Northland", 0.5, 0.125, 0.125, 0.125, "<.01", 0.125, 1],
    ]
    policy = [
        list("abcdef"),
        ["New Mexico", "Yes", 8, 4, 3, 1],
        ["Northland", "N/A", 5, "N/A"],
    ]
    income = [
        ["Location", *domain.INCOME_BAND_HEADERS.values()],
        ["Northland", 0.4, 0.3, "", 0.1],
    ]
    ages = [
        [
            "Location",
            *(f"2008__{group}" for group in domain.AGE_GROUP_HEADERS.values()),
        ],
        [domain.NATIONAL, 2_000_000, "N/A", 2_500_000],
    ]
    limits = [
        ["Location", "May 2003", "January 2009", "December 2009"],
        ["Northland", 1, 1.25, 1.5],
    ]
    reports = {
        **dict.fromkeys(domain.COVERAGE_FILES, coverage),
        **dict.fromkeys(domain.AGE_FILES, ages),
        domain.POLICY_FILE: policy,
        domain.INCOME_FILE: income,
        domain.LIMITS_FILE: limits,
    }
    responses = {"race": race, "county": county}
    return {
        "api_payloads": [
            payload(*response, batch_id=batch_id) for response in responses.items()
        ],
        "report_files": [
            make_report(*report, batch_id=batch_id) for report in reports.items()
        ],
    }


def save_as_files(folder: Path, responses: bool = True) -> None:
    """Write the download batch to ``folder`` as raw files."""
    folder.mkdir(parents=True, exist_ok=True)
    download = make_complete_download()
    for report in download["report_files"]:
        (folder / report["file_name"]).write_text(report["content"])
    for response in download["api_payloads"] if responses else []:
        (folder / f"{response['dataset']}_2018.json").write_text(response["body"])
