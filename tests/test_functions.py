"""Tests for column functions on hand-picked values. All addresses are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tillstar.functions import currency, masking, money, network, text, times, urls
from tillstar.sources.inputs import create_literal_df

VALUE = "value"


def check(spark, column, cases, ddl=f"{VALUE} string"):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = create_literal_df(spark, inputs, ddl).select(column).collect()
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_strip_trims_unicode_whitespace(spark):
    check(
        spark,
        text.strip(VALUE),
        {"\t\N{NO-BREAK SPACE} a b\N{IDEOGRAPHIC SPACE}\n": "a b", " ": "", None: None},
    )


def test_parse_price_keeps_only_digits_and_dots(spark):
    prices = {
        "$ 1,234.50": "1234.5",
        "399,00": "39900",
        "1.234,56": "1.23456",
        "-5": "5",
        "0.0000000005": "1e-9",
    }
    invalid = dict.fromkeys(
        ["1.234.567", "", ".", "on request", "10000000000000", None]
    )
    check(
        spark,
        money.parse_price(VALUE),
        {raw: Decimal(price) for raw, price in prices.items()} | invalid,
    )


def test_line_amount_is_exact_or_null_on_overflow(spark):
    cases = {
        (3, Decimal("0.333333333")): Decimal("0.999999999"),
        (10**18 + 1, Decimal("0.000000001")): Decimal("1000000000.000000001"),
        (-(2**63), Decimal("0.000000001")): Decimal("-9223372036.854775808"),
        (-10, Decimal("1000000000000")): None,
        (2**63 - 1, Decimal("9999999999999")): None,
    }
    check(
        spark,
        money.line_amount("quantity", "price"),
        cases,
        "quantity bigint, price decimal(22,9)",
    )


def test_convert_to_usd_rounds_half_up_to_nine_decimals(spark):
    cases = {
        (Decimal("12.345678912"), Decimal("0.000039")): Decimal("0.000481481"),
        (Decimal("-0.000000001"), Decimal("0.5")): Decimal("-0.000000001"),
    }
    check(
        spark,
        money.convert_to_usd("amount", "rate"),
        cases,
        "amount decimal(22,9), rate decimal(15,9)",
    )


def test_currency_code_normalizes_labels(spark):
    cases = {
        " € ": "EUR",
        "usd": "USD",
        "Kč": "CZK",
        "kč": "KČ",
        "Lei": "RON",
        "A$": "A$",
        "\t": "UNKNOWN",
        None: "UNKNOWN",
    }
    check(spark, currency.currency_code(VALUE), cases)


def test_parse_local_datetime_returns_null_for_invalid_input(spark):
    cases = {"2024-1-5 2:13:14": "02:13:14", "2024-03-10 02:30:00": "02:30:00"}
    invalid = dict.fromkeys(
        [
            "2024-02-30 10:00:00",
            "2024-01-05T02:13:14",
            "2024-01-05 24:00:00",
            "2024-01-05",
            None,
        ]
    )
    check(spark, times.time_of_day(times.parse_local_datetime(VALUE)), cases | invalid)


def test_utc_date_converts_epoch_seconds(spark):
    cases = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        None: None,
    }
    check(spark, times.utc_date(VALUE), cases, f"{VALUE} bigint")


def test_slug_names(spark):
    cases = {
        "/a/gold-ring_x.HTML?q=1": "Gold Ring X",
        "/a/b/": "B",
        "d'arvo-3mm": "D'Arvo 3Mm",
        "https://shop.example": None,
    }
    check(
        spark,
        urls.slug_name(VALUE),
        cases | {"/" + "a-" * 5_000: " ".join("A" * 5_000)},
    )


def test_ipv4_to_number(spark):
    invalid = dict.fromkeys(
        ["1.2.3.04", "1.2.3.256", "1.2.3", "1.2.3.4\n", "::1", "9" * 30, None]
    )
    check(
        spark,
        network.ipv4_to_number(VALUE),
        {"0.0.1.2": 258, "255.255.255.255": 2**32 - 1} | invalid,
    )


def test_mask_email_never_exposes_full_local_part(spark):
    cases = {
        "maribel@x.example": "ma****@x.example",
        "ab@x": "****@x",
        "a@b@x": "a@****@x",
        "plain": "****",
        "": "****",
    }
    check(spark, masking.mask_email(col(VALUE)), cases | {None: None})


def test_mask_ip_keeps_only_network_prefix(spark):
    check(
        spark,
        masking.mask_ip(col(VALUE)),
        {"10.2.3.999": "10.2.3.0", "::1": "****", "1.2.3.4\n": "****", None: None},
    )
