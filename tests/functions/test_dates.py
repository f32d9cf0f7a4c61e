from pyspark.sql import functions as F

from lodgebook.functions.dates import (
    DAY_FIRST_FORMAT,
    check_out,
    age_in_years,
    parse_date_strict,
)
from tests.support.rows import day, make_df


def test_parses_only_valid_dates_in_exact_format(spark):
    malformed = [
        "31/02/2020",
        "3/4/2020",
        "",
        "2020-02-29",
        "29/02/2020\n",
        "01/01/0000",
        "01/01/20200",
        None,
    ]
    df = make_df(spark, "text string", zip(["29/02/2020", *malformed]))
    parsed = dict(
        df.select("text", parse_date_strict(F.col("text"), DAY_FIRST_FORMAT)).collect()
    )
    assert parsed == {"29/02/2020": day("2020-02-29")} | dict.fromkeys(malformed)


def test_check_out_is_null_outside_supported_date_range(spark):
    expected = {
        ("2020-02-28", 2): "2020-03-01",
        ("2020-01-01", -1): "2019-12-31",
        ("9999-12-30", 1): "9999-12-31",
        ("9999-12-30", 2): None,
        ("0001-01-02", -2): None,
        ("2020-01-01", 2**63 - 1): None,
        ("2020-01-01", None): None,
        (None, 1): None,
    }
    stays = make_df(
        spark,
        "arrival_date date, duration_days bigint",
        [(day(arrival), nights) for arrival, nights in expected],
    )
    assert [
        row[0] for row in stays.select(check_out().cast("string")).collect()
    ] == list(expected.values())


def test_leap_day_birthday_increments_age_on_march_1_in_non_leap_years(spark):
    as_of_dates = ["2021-02-28", "2021-03-01", "2024-02-29", "2000-02-28"]
    people = make_df(
        spark,
        "born date, today date",
        [(day("2000-02-29"), day(as_of)) for as_of in as_of_dates],
    )
    assert [
        row[0] for row in people.select(age_in_years("born", "today")).collect()
    ] == [20, 21, 24, -1]
