"""Secrets in texts: known forms, and strings whose characters look random.

Known forms (leftmost, non-overlapping per kind):

* ``assign``: a value of 8 or more characters given to a name such as
  ``password`` or ``api_key``;
* ``access``: access keys, ``AKIA`` and capitals or digits, 16 or more in all;
* ``hex``: 32 or more lower-case hexadecimal digits.

``random`` spans are added by entropy. Candidates are strings of 20 or more
characters of the base64 alphabet. A window of :data:`WINDOW` characters slides
along each; the counts of its characters are updated by the one that enters and
the one that leaves, and give its Shannon entropy at every step. The candidate
is reported when the highest entropy reaches the limit of its character class
(hexadecimal digits, or mixed letters and digits). The allow-list suppresses
candidates without digits or of digits only, UUIDs, values that name themselves
examples, and paths. Slashes are base64 characters too, so a candidate counts as
a path only if all its pieces look like words, numbers or short hexadecimal ids.

Every step is a built-in function of one row: no shuffle, no Python.

Defined cases: a NULL or empty text has no spans; equal spans of two kinds are
both kept; repeated rows give equal results; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from energy_rules.llm import spans as sp
from energy_rules.llm.common import text_of

KINDS = ("assign", "access", "hex", "random")
WINDOW = 20
#: Bits a character in a window of 20: random text reaches these, words and counters don't.
HEX_LIMIT, MIXED_LIMIT = 2.9, 3.7

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ALLOWED = (
    r"^[^0-9]*$|^[0-9+/_=-]*$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|(?i)example|sample|placeholder|x{6}"
)
PATH = r"^/|/.*/.*/"
#: A piece of a path: a word or joined capitalised words with digits around, a short hexadecimal id, or up to four characters.
PATH_PIECE = (
    r"^(?:[0-9]*+(?:[A-Z]++|[A-Z]{0,5}[a-z]*+(?:[A-Z][a-z]{2,}+){0,8})[0-9]*+|[0-9a-f]{1,19}|[0-9A-F]{1,19}|.{0,4})$"
)
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` neighbouring characters.

    Each step lets one character into the window or out of it. The state holds
    the count of every character in the window and the sum of c log2 c over the
    counts; the entropy is log2(window) less that sum divided by the window.
    """
    places = F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), lambda c: F.instr(F.lit(_ALPHABET), c))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), window), places), F.lit(1), F.length(value))
    moves = F.flatten(F.zip_with(leaving, places, lambda out, into: F.array(-out, into)))

    def c_log_c(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))

    def step(state: Column, move: Column) -> Column:
        at = F.abs(move)
        count = F.element_at(state["counts"], at)
        changed = count + F.signum(move).cast("int")
        total = state["total"] + c_log_c(changed) - c_log_c(count)
        filled = state["filled"] + F.signum(move).cast("int")
        counts = F.concat(
            F.slice(state["counts"], F.lit(1), at - 1), F.array(changed), F.slice(state["counts"], at + 1, F.lit(len(_ALPHABET)))
        )
        best = F.when(filled == window, F.greatest(state["best"], F.log2(F.lit(float(window))) - total / window))
        return F.when(move == 0, state).otherwise(F.struct(
            counts.alias("counts"), total.alias("total"), filled.alias("filled"),
            F.coalesce(best, state["best"]).alias("best"),
        ))

    start = F.struct(
        F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(0).alias("filled"), F.lit(0.0).alias("best"),
    )
    return F.aggregate(moves, start, step, lambda s: s["best"])


def _is_path(value: Column) -> Column:
    return value.rlike(PATH) & F.forall(F.split(value, "[/+_=-]"), lambda piece: piece.rlike(PATH_PIECE))


def _looks_random(value: Column) -> Column:
    limit = F.when(value.rlike("^[0-9a-fA-F]+$"), HEX_LIMIT).otherwise(MIXED_LIMIT)
    return F.when(value.rlike(ALLOWED) | _is_path(value), False).otherwise(highest_entropy(value) >= limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` and ``spans``, arrays of (kind, start, end, value) in text order.

    ``base`` has the known forms, ``spans`` these and the random strings.
    Columns of these names that ``docs`` already has are replaced.
    """
    text = text_of()
    return sp.with_spans(
        docs,
        [
            sp.located(text, ASSIGN, "assign", lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 8),
            sp.located(text, ACCESS, "access", lambda v: F.length(v) >= 16),
            sp.located(text, HEX, "hex", lambda v: F.lit(True)),
        ],
        [sp.located(text, CANDIDATE, "random", _looks_random)],
        KINDS,
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; texts without one are unchanged."""
    # The row travels as one value, so that its own columns can't clash with those of the spans.
    found = find_secrets(docs.select("text", F.struct(*docs.columns).alias("_row")))
    text = F.when(F.size("spans") > 0, sp.masked(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return found.select(*[text.alias("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
