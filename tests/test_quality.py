from functools import cache
from random import Random

from statpanel.operators.components import connected_components
from statpanel.quality.cells import cell_quality_profile, validate_county_rows
from statpanel.quality.consistency import share_sum_check
from statpanel.quality.documents import payload_audit
from statpanel.quality.locations import (
    REPORT_TABLES,
    location_name_repair,
    state_identity_groups,
)
from statpanel.session import create_small_df
from tests.building import make_county_row, append_source_rows, payload
from tests.comparing import assert_rows


def test_each_county_row_is_accepted_or_quarantined_once(spark, source, output):
    valid = make_county_row("01001", 2018, "N/A", nui_pt=" 12.0", row_id=1)
    invalid = make_county_row("01002", 2018, "100.1", name=" ", row_id=2)
    validate_county_rows(
        spark,
        append_source_rows(source, county_rows=[valid, valid, invalid, invalid]),
        output,
    )

    accepted_df = spark.read.parquet(str(output / "accepted"))
    assert_rows(accepted_df.select("row_id", "nui_pt", "pctui_pt"), [(1, 12, None)])
    quarantine_df = spark.read.parquet(str(output / "quarantine"))
    assert_rows(
        quarantine_df.select("row_id", "pctui_pt", "reasons"),
        [(2, "100.1", ["name", "rate"])],
    )


def test_malformed_and_failed_responses_are_quarantined_with_full_body(
    spark, source, output
):
    responses = [
        payload("race", [["NAME"]]),
        payload("race", {}),
        payload("race", [], http_status=500),
    ]
    payload_audit(spark, append_source_rows(source, api_payloads=responses), output)
    quarantine_df = spark.read.parquet(str(output / "quarantine"))
    assert_rows(
        quarantine_df.select("verdict", "body"), [("malformed", "{}"), ("failed", "[]")]
    )


def test_share_sum_bounds_are_inclusive(spark, source):
    base_row = {
        "data_year": 2018,
        "non_group": ".1",
        "medicaid": ".2",
        "medicare": ".1",
        "uninsured": ".1",
    }
    cases = [(".502", "0"), (".503", "0"), (".498", "0"), (".497", "0")]
    cases += [(".488", "<.01"), (".487", "<.01")]
    rows = [base_row | {"location": a, "employer": a, "military": b} for a, b in cases]
    violations_df = share_sum_check(
        spark, append_source_rows(source, coverage_rows=rows)
    ).select("location", "problem")
    assert_rows(violations_df, [(".503", "over"), (".497", "under"), (".487", "under")])


def test_profile_includes_empty_tables(spark, empty_source):
    profile_df = cell_quality_profile(spark, empty_source).drop(
        "table_name", "column_name"
    )
    assert_rows(profile_df, [(0, 0, 0, 0, None, None)] * 74)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_name_repair_matches_brute_force_search(spark, source):
    rng = Random(2)

    def generate_strings(count):
        alphabet = "aaAbBéÉ \N{NO-BREAK SPACE}\n\N{GRINNING FACE}"
        return {
            "".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(count)
        }

    def normalize(text):
        return " ".join(text.lower().split())

    names = generate_strings(60)
    locations = generate_strings(500)
    append_source_rows(source, race_rows=[{"name": name} for name in [*names, None]])
    rows = [{"location": location} for location in [*locations, "United States", None]]
    append_source_rows(
        source, **{table: rows[index::2] for index, table in enumerate(REPORT_TABLES)}
    )

    expected = []
    for location in locations - names:
        distance, name = min(
            (edit_distance(normalize(location), normalize(name)), name)
            for name in names
        )
        expected.append(
            (location, name, distance) if distance <= 1 else (location, None, None)
        )
    assert {row[2] for row in expected} == {0, 1, None}
    assert_rows(location_name_repair(spark, source), expected)


def test_state_codes_are_linked_only_by_non_blank_names(spark, source):
    pairs = [
        ("03", "A"),
        ("02", "A"),
        ("02", "B"),
        ("01", "B"),
        ("04", ""),
        ("05", ""),
        ("05", None),
    ]
    append_source_rows(
        source, race_rows=[{"state": state, "name": name} for state, name in pairs]
    )
    linked_rows = [(state, "01", 3, 2) for state in ("01", "02", "03")]
    assert_rows(
        state_identity_groups(spark, source),
        [*linked_rows, ("04", "04", 1, 0), ("05", "05", 1, 0)],
    )


def test_long_chain_and_star_graph_each_form_one_component(spark):
    chain_edges = [(node, node + 1) for node in range(499)]
    star_edges = [(node, 1000) for node in range(1000, 1300)]
    labels_df = connected_components(
        create_small_df(spark, chain_edges + star_edges, "a int, b int")
    )
    stats_df = labels_df.groupBy("component").agg({"node": "min", "*": "count"})
    assert_rows(stats_df.select("`min(node)`", "`count(1)`"), [(0, 500), (1000, 300)])


def test_name_repair_reports_very_long_location_without_truncation(spark, source):
    long_name = "Northland " * 7000
    locations = [{"location": long_name}, {"location": "Nortland"}]
    tables = dict.fromkeys(REPORT_TABLES, locations)
    append_source_rows(
        source, race_rows=[{"name": "Northland"}, {"name": "x" * 50_000}], **tables
    )
    repairs_df = location_name_repair(spark, source)
    assert_rows(repairs_df, [(long_name, None, None), ("Nortland", "Northland", 1)])


def test_connected_components_finishes_small_edge_set_in_one_task(spark):
    edges = [
        (f"{chain}{step}", f"{chain}{step + 1}") for chain in "ab" for step in range(40)
    ]
    edges_df = create_small_df(spark, edges, "one string, other string")
    labels_df = connected_components(edges_df, finish_at=50)
    grouped = labels_df.selectExpr("left(node, 1) AS chain", "component").groupBy(
        "chain", "component"
    )
    assert_rows(grouped.count().drop("component"), [("a", 41), ("b", 41)])
