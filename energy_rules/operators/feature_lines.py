"""Exported ten-feature text lines: parsing and quarantine.

A line is trimmed of characters up to U+0020 at both ends and split on
``;``. It parses when it has at least ten fields (later ones are ignored)
and fields 1-6, 9 and 10 read as numbers; fields 7 and 8 are text taken as
is. Lines that do not parse go to quarantine unchanged, so every input line
lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from energy_rules.functions.parsing import is_number_text, parse_double, trim_control

FIELD_SEPARATOR = ";"
NUMERIC_FIELDS = {0: "rate", 1: "cpu", 2: "distance", 3: "temp", 4: "voltage", 5: "screen", 8: "wifi_strength", 9: "wifi_speed"}
TEXT_FIELDS = {6: "mobile_network", 7: "network"}
ORDER = ("rate", "cpu", "distance", "temp", "voltage", "screen", "mobile_network", "network", "wifi_strength", "wifi_speed")


def _split(lines: DataFrame, separator: str) -> DataFrame:
    import re

    fields = F.split(trim_control(F.col("line")), re.escape(separator), -1)
    numeric_ok = [F.coalesce(is_number_text(F.get(F.col("_f"), i), hexadecimal=True), F.lit(False)) for i in NUMERIC_FIELDS]
    ok = F.size("_f") >= 10
    for c in numeric_ok:
        ok = ok & c
    return lines.withColumn("_f", fields).withColumn("_ok", ok)


def parse_feature_lines(lines: DataFrame, separator: str = FIELD_SEPARATOR) -> DataFrame:
    """Typed feature rows ``(file_name, line_no, rate .. wifi_speed)`` of the lines that parse."""
    s = _split(lines, separator).where(F.col("_ok"))
    cols = {name: parse_double(F.get(F.col("_f"), i), hexadecimal=True) for i, name in NUMERIC_FIELDS.items()}
    cols.update({name: F.get(F.col("_f"), i) for i, name in TEXT_FIELDS.items()})
    return s.select("file_name", "line_no", *[cols[name].alias(name) for name in ORDER])


def quarantine_feature_lines(lines: DataFrame, separator: str = FIELD_SEPARATOR) -> DataFrame:
    """``(file_name, line_no, line)`` of every line that does not parse, exactly as stored."""
    return _split(lines, separator).where(~F.col("_ok")).select("file_name", "line_no", "line")
