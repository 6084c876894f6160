import pytest
from pyspark.errors import PySparkException

from statpanel import operators as ops
from statpanel.functions.cells import plain_decimal
from statpanel.session import create_small_df
from tests.building import day
from tests.comparing import assert_rows


@pytest.fixture
def shares(spark):
    rows = [
        ("United States", 2008, "0.5"),
        ("North", 2008, "<.01"),
        (None, 2018, "N/A"),
    ]
    return create_small_df(
        spark, rows, "location string, year int, `400%+ (U.S.)` string"
    )


SHARE_COLUMN = "400%+ (U.S.)"


class TestColumns:
    def test_special_characters_in_column_names_are_literal(self, shares):
        assert ops.select_columns(shares, [SHARE_COLUMN, "year"]).columns == [
            SHARE_COLUMN,
            "year",
        ]
        assert ops.drop_columns(shares, SHARE_COLUMN).columns == ["location", "year"]
        assert ops.distinct_rows(shares, SHARE_COLUMN).count() == 3

    def test_drop_columns_rejects_unknown_column(self, shares):
        with pytest.raises(ValueError, match="Footnotes"):
            ops.drop_columns(shares, ["year", "Footnotes"])

    def test_rename_columns_swaps_names_and_ignores_missing_columns(self, shares):
        renamed_df = ops.rename_columns(
            shares, {"location": "year", "year": "location", "no": "x"}
        )
        assert renamed_df.dtypes[:2] == [("year", "string"), ("location", "int")]

    @pytest.mark.parametrize("names", [["a", "b"], ["a", "b", "a"]])
    def test_rename_positional_rejects_wrong_count_or_duplicates(self, shares, names):
        with pytest.raises(ValueError):
            ops.rename_positional(shares, names)

    def test_relabel_period_rejects_name_collision(self, spark):
        wide_df = create_small_df(
            spark, [], "`December 2009` double, `January 2010` double"
        )
        with pytest.raises(ValueError, match="January 2010"):
            ops.relabel_period(wide_df, {"December 2009": "January 2010"})


class TestFilters:
    def test_split_rollup_keeps_each_row_once_and_treats_nulls_as_detail(self, shares):
        split = ops.split_rollup(shares, "location", "United States")
        assert_rows(split.rollup.select("location"), [("United States",)])
        assert_rows(split.detail.select("location"), [("North",), (None,)])

    def test_filter_since_is_inclusive_and_exclusion_keeps_nulls(self, shares):
        filtered_df = ops.filter_since(
            shares, "year", 2008, exclude={"location": "North"}
        )
        assert_rows(filtered_df.select("location"), [("United States",), (None,)])

    def test_filter_any_of_with_empty_list_returns_no_rows(self, shares):
        assert ops.filter_any_of(shares, "year", []).isEmpty()

    def test_slice_rows_stop_is_exclusive(self, spark):
        assert_rows(ops.slice_rows(spark.range(5), "id", 1, 3), [(1,), (2,)])
        assert_rows(ops.slice_rows(spark.range(5), "id", 3), [(3,), (4,)])


class TestCleaning:
    def test_strict_cast_rejects_invalid_values_but_allows_missing(self, shares):
        with pytest.raises(PySparkException, match="<.01"):
            ops.cast_numeric(shares, {SHARE_COLUMN: "double"}, strict=True).collect()
        valid_df = ops.filter_equals(shares, SHARE_COLUMN, "<.01", negate=True)
        cast_df = ops.cast_numeric(valid_df, {SHARE_COLUMN: "double"}, strict=True)
        assert_rows(cast_df, [("United States", 2008, 0.5), (None, 2018, None)])

    @pytest.mark.parametrize("types", [{"absent": "double"}, {SHARE_COLUMN: "date"}])
    def test_cast_rejects_unknown_columns_and_unsupported_types(self, shares, types):
        with pytest.raises(ValueError):
            ops.cast_numeric(shares, types)

    @pytest.mark.parametrize(
        ("scope", "hit"), [("cell", ("North", 2008, "0")), ("row", ("0", 0, "0"))]
    )
    def test_replace_censored_zeroes_cell_or_row_by_scope(self, shares, scope, hit):
        replaced_df = ops.replace_censored(shares, SHARE_COLUMN, scope=scope)
        assert_rows(
            replaced_df, [("United States", 2008, "0.5"), hit, (None, 2018, "N/A")]
        )

    @pytest.mark.parametrize(("scope", "year"), [("cell", 2018), ("row", None)])
    def test_sentinel_to_null_is_idempotent(self, shares, scope, year):
        cleaned_df = ops.sentinel_to_null(shares, SHARE_COLUMN, scope=scope)
        expected = [
            ("United States", 2008, "0.5"),
            ("North", 2008, "<.01"),
            (None, year, None),
        ]
        assert_rows(cleaned_df, expected)
        assert_rows(
            ops.sentinel_to_null(cleaned_df, SHARE_COLUMN, scope=scope), expected
        )

    def test_sentinel_to_null_rejects_unknown_scope(self, shares):
        with pytest.raises(ValueError, match="scope"):
            ops.sentinel_to_null(shares, SHARE_COLUMN, scope="column")

    def test_fill_missing_fills_string_and_numeric_columns(self, spark):
        nulls_df = create_small_df(
            spark, [(None, None, None)], "`a.b` string, n bigint, x double"
        )
        assert_rows(ops.fill_missing(nulls_df), [("0", 0, 0.0)])


class TestDeriving:
    def test_rescale_divides_by_factor(self, spark):
        rescaled_df = ops.rescale(
            create_small_df(spark, [(18.1,)], "rate double"), "rate", 100
        )
        assert rescaled_df.first().rate == 18.1 / 100

    def test_sum_columns_propagates_nulls(self, spark):
        df = create_small_df(spark, [(1.0, 2.0), (1.0, None)], "a double, b double")
        assert_rows(
            ops.sum_columns(df, ["a", "b"], "sum").select("sum"), [(3.0,), (None,)]
        )

    def test_case_map_uses_default_for_unmapped_and_null_labels(self, shares):
        mapped_df = ops.case_map(shares, "location", {"North": 1}, 0, "code").select(
            "location", "code"
        )
        assert_rows(mapped_df, [("United States", 0), ("North", 1), (None, 0)])

    def test_split_to_columns_uses_literal_delimiter_and_keeps_remainder(self, spark):
        df = create_small_df(spark, [("a.b.c",), ("ab",), (None,)], "text string")
        split_df = ops.split_to_columns(df, "text", ".", ["head", "rest"]).drop("text")
        assert_rows(split_df, [("a", "b.c"), ("ab", None), (None, None)])


class TestReshaping:
    @pytest.fixture
    def wide(self, spark):
        rows = [("partly", "1", "N/A", "3"), ("empty", None, "x", None)]
        return create_small_df(
            spark,
            rows,
            "id string, `2008__a` string, `2008__b` string, `2009__b` string",
        )

    def test_melt_keeps_null_values(self, wide):
        long_df = ops.melt(
            wide, "id", {"2008__a": "A", "2008__b": "B"}, "name", "value", plain_decimal
        )
        null_rows = [("partly", "B", None), ("empty", "A", None), ("empty", "B", None)]
        assert_rows(long_df, [("partly", "A", 1.0), *null_rows])

    def test_stack_columns_drops_null_values(self, wide):
        long_df = ops.stack_columns(wide, "id", "name", "value", plain_decimal)
        assert_rows(long_df, [("partly", "2008__a", 1.0), ("partly", "2009__b", 3.0)])

    def test_stack_compound_drops_only_all_null_years(self, wide):
        long_df = ops.stack_compound(wide, "id", parse=plain_decimal)
        assert long_df.columns == ["id", "year", "a", "b"]
        assert_rows(long_df, [("partly", 2008, 1.0, None), ("partly", 2009, None, 3.0)])

    def test_stack_compound_does_not_convert_null_to_zero(self, spark):
        wide_df = spark.range(1).selectExpr(
            "id", "1d AS y2008__a", "double(NULL) AS y2009__a", "2d AS y2009__b"
        )
        assert_rows(
            ops.stack_compound(wide_df, "id"),
            [(0, 2008, 1.0, None), (0, 2009, None, 2.0)],
        )

    def test_stack_compound_requires_compound_column_names(self, shares):
        with pytest.raises(ValueError, match="<year>"):
            ops.stack_compound(shares, "location")


class TestCombining:
    def test_join_lookup_drops_null_keys_and_fans_out_on_duplicates(
        self, spark, shares
    ):
        lookup_df = create_small_df(
            spark,
            [("North", "Yes"), ("North", "No"), (None, "?")],
            "location string, flag string",
        )
        joined_df = ops.join_lookup(shares, lookup_df, "location", "flag").select(
            "location", "flag"
        )
        assert_rows(joined_df, [("North", "Yes"), ("North", "No")])

    def test_join_crosswalk_deduplicates_pairs_and_drops_nulls(self, spark, shares):
        rows = [
            ("North", code, year)
            for year, code in enumerate(["01", "01", "02", None], 2008)
        ]
        trend_df = create_small_df(spark, rows, "name string, state string, time int")
        joined_df = ops.join_crosswalk(
            shares, trend_df, "location", "name", "state", keep_right_key=True
        )
        assert_rows(
            joined_df.select("name", "state"), [("North", "01"), ("North", "02")]
        )
        assert (
            "name"
            not in ops.join_crosswalk(
                shares, trend_df, "location", "name", "state"
            ).columns
        )

    def test_union_by_name_fills_missing_columns_with_null(self, spark):
        dfs = [
            create_small_df(spark, [(1, "x")], "a int, b string"),
            create_small_df(spark, [("y",)], "b string"),
        ]
        assert_rows(ops.union_by_name(dfs), [(1, "x"), (None, "y")])

    def test_current_rows_keeps_latest_fetched_row_regardless_of_arrival_order(
        self, spark
    ):
        rows = [
            ("late", 1, day(2), None),
            ("late", 2, day(1), "old"),
            ("tie", 3, day(1), "first"),
            ("tie", 4, day(1), "second"),
            (None, 5, day(9), "keyless"),
        ]
        raw_df = create_small_df(
            spark,
            rows,
            "key string, row_id bigint, fetched_at timestamp_ntz, cell string",
        )
        assert_rows(
            ops.current_rows(raw_df, "key", "cell"), [("late", None), ("tie", "second")]
        )


class TestColumnsThatAreNumbersAlready:
    def test_cast_numeric_is_idempotent(self, spark):
        rows = [(text, text) for text in ("13779800.0", "0.0005", "0.25", "N/A")]
        types = {"a": "double", "b": "bigint"}
        cast_df = ops.cast_numeric(
            create_small_df(spark, rows, "a string, b string"), types
        )
        assert_rows(ops.cast_numeric(cast_df, types, strict=True), cast_df.collect())

    def test_int_cast_flags_fractions_and_overflow_and_treats_nan_as_missing(
        self, spark
    ):
        doubles_df = create_small_df(
            spark, [(1.37798e7,), (5e-4,), (1e30,), (float("nan"),)], "a double"
        )
        ints_df = ops.cast_numeric(doubles_df, {"a": "int"}, bad_col="bad")
        assert_rows(ints_df, [(13779800, None), (None, "a"), (None, "a"), (None, None)])
        assert_rows(ops.keep_numbers(doubles_df, "a"), [(1.37798e7,), (5e-4,), (1e30,)])


def test_case_map_can_map_label_to_null(shares):
    mapped_df = ops.case_map(
        shares, "location", {"North": None, "United States": 1}, 0, "code"
    )
    assert_rows(
        mapped_df.drop("year", SHARE_COLUMN),
        [("United States", 1), ("North", None), (None, 0)],
    )
