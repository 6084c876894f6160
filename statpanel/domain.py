"""Labels, periods, headers and file names used in the published statistics."""

# Location value of a report's national row.
NATIONAL = "United States"

# Race group labels as returned by the statistics API.
ALL_RACES = "All Races"
WHITE = "White alone, not Hispanic"
BLACK = "Black alone, not Hispanic"
OTHER_RACES = "Other groups combined"
RACE_GROUPS = (WHITE, BLACK, OTHER_RACES)

# Expansion flag values that determine a state's cohort.
EXPANDED = "Yes"
NOT_EXPANDED = "No"

# Charts compare the snapshot year with the base year.
BASE_YEAR = 2008
SNAPSHOT_YEAR = 2018
ESTIMATE_YEARS = range(2008, 2019)
COVERAGE_YEARS = range(2008, 2020)

# Output column -> header in a statistics API response.
ESTIMATE_HEADERS = {
    "name": "NAME",
    "stabrev": "STABREV",
    "geoid": "GEOID",
    "nui_pt": "NUI_PT",
    "pctui_pt": "PCTUI_PT",
    "racecat": "RACECAT",
    "race_desc": "RACE_DESC",
    "agecat": "AGECAT",
    "age_desc": "AGE_DESC",
    "time": "time",
    "state": "state",
    "county": "county",
}

# Expected response headers for each dataset.
DATASET_HEADERS = {
    "race": (
        "NAME",
        "STABREV",
        "NUI_PT",
        "PCTUI_PT",
        "RACECAT",
        "RACE_DESC",
        "time",
        "state",
    ),
    "age": (
        "NAME",
        "STABREV",
        "NUI_PT",
        "PCTUI_PT",
        "AGECAT",
        "AGE_DESC",
        "time",
        "state",
    ),
    "county": ("NAME", "GEOID", "STABREV", "PCTUI_PT", "time", "state", "county"),
}

# Data types of an estimate's two measures: uninsured count and uninsured percentage.
MEASURE_TYPES = {"nui_pt": "bigint", "pctui_pt": "double"}

# Output column -> header in a coverage, income or age report.
SHARE_HEADERS = {
    "employer": "Employer",
    "non_group": "Non-Group",
    "medicaid": "Medicaid",
    "medicare": "Medicare",
    "military": "Military",
    "uninsured": "Uninsured",
}
INCOME_BAND_HEADERS = {
    "under_100": "Under 100%",
    "from_100_to_199": "100-199%",
    "from_200_to_399": "200-399%",
    "from_400": "400%+",
}
AGE_GROUP_HEADERS = {
    "adults": "Adults 19-64",
    "children": "Children 0-18",
    "total": "Total",
}
LOCATION_HEADER = {"location": "Location"}

SHARES = tuple(SHARE_HEADERS)
INCOME_BANDS = tuple(INCOME_BAND_HEADERS)
AGE_GROUPS = tuple(AGE_GROUP_HEADERS)

# Shares charted individually, and shares aggregated into "Other".
MAIN_SHARES = ("employer", "medicaid", "uninsured")
OTHER_SHARES = ("non_group", "medicare", "military")

# Expansion report columns, mapped by position because the header names vary.
POLICY_COUNTS = (
    "total_medicaid_enrollment",
    "expansion_enrollment",
    "enrollment_newly_eligible",
    "enrollment_not_newly_eligible",
)
POLICY_COLUMNS = ("location", "expanded_medicaid", *POLICY_COUNTS)

# The three age group reports. Each file name is the report name plus ".csv".
MEDICAID_RATE_REPORT = "medicaid_age_percent"
MEDICAID_COUNT_REPORT = "medicaid_age_number"
UNINSURED_RATE_REPORT = "uninsured_by_age_2008_2019"
AGE_REPORTS = (MEDICAID_RATE_REPORT, MEDICAID_COUNT_REPORT, UNINSURED_RATE_REPORT)

# Report files expected in a complete download.
POLICY_FILE = "medicaid_expansion_enrollment.csv"
COVERAGE_FILE_PATTERN = "coverage_by_state_{year}.csv"
INCOME_FILE = "uninsured_by_fpl_2018.csv"
LIMITS_FILE = "medicaid_parents_income_eligibility.csv"
COVERAGE_FILES = tuple(
    COVERAGE_FILE_PATTERN.format(year=year) for year in COVERAGE_YEARS
)
AGE_FILES = tuple(f"{report}.csv" for report in AGE_REPORTS)
EXPECTED_FILES = (POLICY_FILE, *COVERAGE_FILES, INCOME_FILE, *AGE_FILES, LIMITS_FILE)
