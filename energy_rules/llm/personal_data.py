"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Base kinds (leftmost, non-overlapping per kind; proposals that fail are dropped):

* ``email``: an address with a dotted domain;
* ``ip``: four numbers of at most 255 joined by dots;
* ``card``: 12 to 19 digits that pass the Luhn check;
* ``phone``: an international number of 9 to 15 digits.

Added kinds: ``iban``, bank account numbers as long as their country code
prescribes and confirmed by their mod-97 checksum, and ``ssn``, social security numbers in their usual form, which have
no checksum and need a supporting word nearby.

Every span has a score: what its form is worth, raised when one of its kind's
context words stands within :data:`NEARBY` characters before it. Added spans are
reported from :data:`LEAST_SCORE` on; base spans always are.

Every step is a built-in function of one row: no shuffle, no Python.

Defined cases: a NULL or empty text has no spans; spans of different kinds may
overlap and are all kept; repeated rows give equal results; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.llm import spans as sp
from energy_rules.llm.common import text_of

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
NEARBY = 40
LEAST_SCORE = 0.5

# A run that failed at its first character fails at every later one; the look-behinds skip those, and
# possessive repeats keep long runs from being tried again, so every search takes linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN_START = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

#: Length of an account number by country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
# Other codes have no prescribed length: theirs reach to the last word end within 34 characters.
IBAN = "^(?:{}|[A-Z]{{2}}(?<!{})[0-9]{{2}}{}{{11,30}})(?![A-Za-z0-9])".format(
    "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items()),
    "|".join(IBAN_LENGTHS.values()).replace(" ", "|"), r"(?:\x20?[A-Z0-9])",
)

#: Worth of a form by itself, and the words that support it.
CONTEXT = {
    "email": (0.9, "mail|contact|write"),
    "ip": (0.5, "ip|address|server|host|login"),
    "card": (0.7, "card|credit|debit|visa|pay"),
    "phone": (0.7, "phone|call|tel|mobile|fax"),
    "iban": (0.9, "iban|account|bank|transfer"),
    "ssn": (0.3, "ssn|social|security"),
}
CONTEXT_BONUS = 0.3


def _numbers_up_to_255(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)"), F.lit(0)) <= 255
    )


def _card(value: Column) -> Column:
    number = sp.digits(value)
    return F.length(number).between(12, 19) & F.call_function("luhn_check", number)


def _mod_97(value: Column) -> Column:
    """Whether an account number's checksum holds: letters count 10 to 35, the first four characters move to the end."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), add) == 1


def _account_numbers(text: Column) -> Column:
    """Spans of account numbers. Each start is tried by itself, so what follows a number or a failed start hides none."""
    def whole(start: Column) -> Column:
        value = F.regexp_extract(F.substring(text, start["start"] + 1, F.lit(68)), IBAN, 0)
        return F.struct(start["kind"].alias("kind"), start["start"].alias("start"), (start["start"] + F.length(value)).alias("end"), value.alias("value"))

    starts = sp.located(text, IBAN_START, "iban", lambda v: F.lit(True))
    return F.filter(F.transform(starts, whole), lambda s: (s["value"] != "") & _mod_97(s["value"]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``spans`` (arrays of kind, start, end, value in text order) and ``scores``.

    ``scores`` has the score of each of ``spans``. Columns of these names that
    ``docs`` already has are replaced.
    """
    text = text_of()

    def supported(span: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(span["start"] - NEARBY, F.lit(0)) + 1, F.least(span["start"], F.lit(NEARBY))))
        score = None
        for kind, (worth, words) in CONTEXT.items():
            value = F.least(F.lit(1.0), F.lit(worth) + F.when(before.rlike(rf"\b(?:{words})"), CONTEXT_BONUS).otherwise(0.0))
            score = F.when(span["kind"] == kind, value) if score is None else score.when(span["kind"] == kind, value)
        return score

    base = [
        sp.located(text, EMAIL, "email", lambda v: F.lit(True)),
        sp.located(text, IP, "ip", _numbers_up_to_255),
        sp.located(text, CARD, "card", _card),
        sp.located(text, PHONE, "phone", lambda v: F.length(sp.digits(v)).between(9, 15)),
    ]
    extra = [
        F.filter(found, lambda s: supported(s) >= LEAST_SCORE)
        for found in (_account_numbers(text), sp.located(text, SSN, "ssn", lambda v: F.lit(True)))
    ]
    return sp.with_spans(docs, base, extra, KINDS).withColumn("scores", F.transform("spans", supported))
