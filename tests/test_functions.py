"""Example-based tests for column expressions. All names are synthetic."""

import unicodedata
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, collect_list, lit

from polyloom.functions import dates, names, numbers, text
from tests.support import make_df


def check(spark, schema, expression, cases):
    """Assert the output of ``expression``. ``cases`` maps each input (a scalar or tuple) to its expected result."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = [
        row[0] for row in make_df(spark, schema, rows).select(expression).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_percent_is_exact_and_rounds_half_up(spark):
    cases = {
        (1, 37): Decimal("2.70"),
        (3, 37): Decimal("8.11"),
        (12, 827): Decimal("1.45"),
        (201, 20_000): Decimal("1.01"),
        (10**14, 10**14): Decimal("100.00"),
        (0, 5): Decimal("0.00"),
        (0, 0): None,
        (1, None): None,
    }
    check(
        spark,
        "part bigint, whole bigint",
        numbers.percent(col("part"), col("whole")),
        cases,
    )


def test_integers_are_parsed_strictly(spark):
    cases = {"02000": 2000, "+7": 7, "-2147483648": -(2**31)}
    cases |= dict.fromkeys([" 2000", "2000\n", "1.0", "2147483648", "٢", "", None])
    check(spark, "text string", numbers.parse_integer(col("text")), cases)


def test_numbers_are_parsed_strictly(spark):
    cases = {"9": 9.0, "-1.5E+2": -150.0, ".5": 0.5, "5.": 5.0}
    cases |= dict.fromkeys(["1,000", "NaN", "Infinity", "1d", "0x1p3", " 7", "e5", ""])
    check(spark, "text string", numbers.parse_number(col("text")), cases)


def test_numeric_sort_key_matches_decimal_ordering(spark):
    magnitudes = [
        "0",
        ".0e5",
        "1",
        "1.",
        "010e-1",
        "0.09",
        ".1",
        "0.11",
        "1e999",
        "100",
        "99.99999999999999999999",
        "12",
    ]
    numerals = [sign + magnitude for sign in ("", "+", "-") for magnitude in magnitudes]
    keyed_df = make_df(spark, "text string", zip(numerals)).withColumn(
        "key", numbers.numeric_sort_key(col("text"))
    )
    groups = keyed_df.groupBy("key").agg(collect_list("text")).orderBy("key").collect()
    assert [set(map(Decimal, texts)) for _, texts in groups] == [
        {v} for v in sorted(set(map(Decimal, numerals)))
    ]


def test_join_parts_keeps_separators_for_nulls(spark):
    cases = {("a", None, "b"): "a  b", (None, None, None): "  "}
    check(
        spark,
        "x string, y string, z string",
        text.join_parts(" ", "x", "y", "z"),
        cases,
    )


def test_contains_any_ignores_case_but_not_accents(spark):
    cases = {
        "La ISLA": True,
        "legislate": True,
        "Ísla": False,
        "5%": True,
        "55": False,
        None: None,
    }
    check(spark, "address string", text.contains_any("address", ["isla", "5%"]), cases)


def test_active_at_includes_start_and_excludes_end(spark):
    before = date(2019, 1, 1)
    as_of = date(2020, 1, 1)
    after = date(2021, 1, 1)
    cases = {
        (as_of, None): True,
        (before, as_of): False,
        (before, after): True,
        (after, None): False,
    }
    cases[None, None] = None
    check(
        spark,
        "start date, end date",
        dates.active_at(col("start"), col("end"), lit(as_of)),
        cases,
    )


def test_active_at_defaults_to_now(spark):
    past, future = date(2000, 1, 1), date(9000, 1, 1)
    cases = {(past, future): True, (past, past): False, (future, None): False}
    check(
        spark, "start date, end date", dates.active_at(col("start"), col("end")), cases
    )


def test_whole_months_between(spark):
    cases = {
        (date(1987, 12, 18), date(1988, 2, 15)): 2,
        (date(2001, 1, 31), date(2001, 2, 28)): 1,
        (date(2001, 1, 1), date(2001, 1, 16)): 0,
        (date(2001, 1, 1), date(2001, 1, 17)): 1,
        (None, date(2001, 1, 1)): None,
    }
    check(
        spark,
        "earlier date, later date",
        dates.whole_months_between("later", "earlier"),
        cases,
    )


def test_full_name_handles_null_parts(spark):
    cases = {
        ("\tAna ", "Rey\n"): "Ana  Rey",
        ("Ana", None): "Ana",
        (None, "Rey"): "Rey",
        (None, None): "",
    }
    check(
        spark, "given string, family string", names.full_name("given", "family"), cases
    )


def test_name_key_normalizes_names(spark):
    cases = {
        "Zoë Q. Marlow (poet)": "marlow zoe",
        "MARLOW, Zoe": "marlow zoe",
        "Ana-Lu Rey": "ana rey",
        "Li Li": "li",
        "Lí Li": "li",
        "Þór Æsirß": "aesirss thor",
        "Łukan Nowik": "nowik ukan",
        "Ida (a) Bay (b": "b ida",
        "123": "",
        None: None,
    }
    check(spark, "name string", names.name_key("name"), cases)


def test_name_key_strips_accents_from_all_latin_1_letters(spark):
    letters = [chr(code) for code in range(0xC0, 0x100)]
    special_cases = {"ß": "ss", "æ": "ae", "þ": "th", "ø": "o", "ð": "d"}
    cases = {
        c: special_cases.get(c.lower(), unicodedata.normalize("NFD", c.lower())[0])
        for c in letters
    }
    check(spark, "name string", names.name_key("name"), cases)


def test_transliterate_converts_names_to_ascii(spark):
    cases = {
        "Łukan Deštel": "lukan destel",
        "Вера Ольмина": "vera olmina",
        "Žan Юя": "zan ua",
    }
    check(spark, "name string", names.transliterate("name"), cases)
