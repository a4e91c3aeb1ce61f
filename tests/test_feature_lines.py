"""Exported feature lines: what parses, what goes to quarantine, and the one-file jobs."""

import math
import random
import struct

import pytest
from energy_rules.operators.feature_lines import parse_feature_lines, quarantine_feature_lines
from energy_rules.plans.csv_jobs import MalformedLineError, mine_csv_report

GOOD = "0.0012;42;0;31;3.9;-1;lte;wifi;-60;72"


def lines(spark, texts, file_name="f.csv"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


def test_parse_and_quarantine_split_every_line(spark):
    texts = [
        GOOD,
        GOOD + ";extra",            # an 11th field is ignored
        "  \t" + GOOD + " \t",      # padding is trimmed
        "0.0012;42;0;31;3.9;-1;lte;wifi;-60",   # 9 fields
        "abc;42;0;31;3.9;-1;lte;wifi;-60;72",   # not a number
        "0.0012;;0;31;3.9;-1;lte;wifi;-60;72",  # empty number
        GOOD.replace(";", ","),     # wrong separator
        "rate;cpu;distance;temp;voltage;screen;mobileNetwork;network;wifiStrength;wifiSpeed",
        "",
        "NaN;1.2000E-3;-1;0;0;1023;null; lte;+Infinity;-1",
    ]
    df = lines(spark, texts)
    parsed = {r["line_no"]: r for r in parse_feature_lines(df).collect()}
    bad = {r["line_no"] for r in quarantine_feature_lines(df).collect()}
    assert set(parsed) == {1, 2, 3, 10}
    assert bad == {4, 5, 6, 7, 8, 9}
    assert parsed[10]["network"] == " lte" and parsed[10]["mobile_network"] == "null"
    assert parsed[10]["wifi_strength"] == float("inf")
    assert parsed[1]["screen"] == -1.0 and parsed[1]["wifi_speed"] == 72.0


def made_up_hexadecimals():
    """Random hexadecimal numbers: halfway cases, many digits, results around the smallest and greatest doubles."""
    made_up = random.Random(8)
    for exponent in (0, 3, -3, 900, 1023, 1020, -1000, -1020, -1030, -1050, -1070, -1074, -1080, -1100):
        for _ in range(25):
            digits = "".join(made_up.choices("0123456789abcDEF", k=made_up.randint(1, 22)))
            point = made_up.randint(0, len(digits))
            yield f"{made_up.choice(['', '-', '+'])}0{made_up.choice('xX')}{digits[:point]}.{digits[point:]}{made_up.choice('pP')}{exponent - 4 * point}"
    yield from ("0x1.00000000000008p0", "0x1.000000000000080000000001p0", "0x1.00000000000018p0", "0x3p-1075", "0x1p-1075", "0x1.1p-1075",
                "0x1.fffffffffffff8p-1023", "0x0p9", "-0x0.0p-99999", "0x1p1023", "0x1.8p3", "0X.8P1", "0x1.p3", "0x00000000000000000000001p0")


def test_hexadecimal_and_line_separators_in_lines(spark):
    df = lines(spark, [GOOD.replace("42", "0x1.8p3"), GOOD.replace("72", "0X.8P1"), GOOD + "\u2028", GOOD.replace("42", "42\u0085")])
    parsed = {r["line_no"]: (r["cpu"], r["wifi_speed"]) for r in parse_feature_lines(df).collect()}
    assert parsed == {1: (12.0, 72.0), 2: (42.0, 1.0)}
    assert {r["line_no"] for r in quarantine_feature_lines(df).collect()} == {3, 4}


def test_csv_report_mines_a_file_with_hexadecimal_numbers(spark):
    made_up = random.Random(2)
    texts = [f"{(0.001 * (i % 7)).hex()};{i % 100};0;31;3.9;-1;lte;{made_up.choice(['wifi', 'lte'])};-60;72" for i in range(80)]
    assert mine_csv_report(lines(spark, texts), "f.csv").count() == 1


def test_csv_report_fails_on_a_malformed_line(spark):
    with pytest.raises(MalformedLineError):
        mine_csv_report(lines(spark, [GOOD, "abc"]), "f.csv")
