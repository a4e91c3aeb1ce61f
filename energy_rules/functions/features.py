"""Declarative feature specifications and the item expressions built from them.

A basket is the set of ``prefix=label`` items of one row. Each feature is
data, not code: a numeric feature says which values get a fixed label, which
are bucketed into equal-frequency buckets (``q1`` .. ``qB``) and which give no
item; a categorical feature says which values collapse to ``unknown``. The
same operators therefore discretize any table with any specification.

Bucket numbering: a value ``x`` gets ``q(1 + number of cuts strictly below
x)``, so buckets are closed on the right and duplicate cuts may skip a label.
NULL and NaN readings never give an item and never feed the cuts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = math.inf


@dataclass(frozen=True)
class Interval:
    """A numeric range; infinite closed bounds accept the infinities."""

    low: float = -INF
    high: float = INF
    low_closed: bool = True
    high_closed: bool = True

    def contains(self, x: Column) -> Column:
        conds = []
        if not (self.low == -INF and self.low_closed):
            conds.append(x >= F.lit(self.low) if self.low_closed else x > F.lit(self.low))
        if not (self.high == INF and self.high_closed):
            conds.append(x <= F.lit(self.high) if self.high_closed else x < F.lit(self.high))
        return reduce(lambda a, b: a & b, conds, F.lit(True))


@dataclass(frozen=True)
class Bins:
    """Reported bin edges of a feature: ``[low, cuts..., high]`` under ``name``."""

    name: str
    low: float
    high: float


@dataclass(frozen=True)
class NumericFeature:
    """A numeric column discretized into fixed labels and quantile buckets.

    ``labels`` are checked in order before bucketing; ``bucket_range`` holds
    the values that are bucketed and therefore feed the cut points;
    ``buckets == 0`` means no bucketing at all.
    """

    column: str
    prefix: str
    buckets: int = 4
    bucket_range: Interval | None = field(default_factory=Interval)
    labels: tuple[tuple[Interval, str], ...] = ()
    bins: Bins | None = None
    excludable: bool = True

    @property
    def fits_cuts(self) -> bool:
        return self.buckets > 1 and self.bucket_range is not None

    def missing(self, x: Column) -> Column:
        return x.isNull() | F.isnan(x)

    def bucketed(self, x: Column) -> Column:
        """True for the values that get a ``qK`` item (and so feed the cuts)."""
        if not self.fits_cuts:
            return F.lit(False)
        cond = ~self.missing(x) & self.bucket_range.contains(x)
        for rng, _ in self.labels:
            cond = cond & ~rng.contains(x)
        return cond

    def invalid(self, x: Column) -> Column:
        """Numbers that neither feed the cuts nor are missing."""
        return ~self.missing(x) & ~self.bucketed(x)

    def label(self, x: Column, cuts: Column | None) -> Column:
        """The item label (without prefix) of ``x``, or NULL when there is none."""
        expr = F.when(self.missing(x), F.lit(None).cast("string"))
        for rng, text in self.labels:
            expr = expr.when(rng.contains(x), F.lit(text))
        if self.fits_cuts:
            expr = expr.when(self.bucketed(x), F.concat(F.lit("q"), bucket_number(x, cuts, self.buckets).cast("string")))
        return expr

    def item(self, x: Column, cuts: Column | None) -> Column:
        return F.concat(F.lit(self.prefix + "="), self.label(x, cuts))


    @property
    def items(self) -> tuple[str, ...]:
        """Every item of the feature; buckets come first, then the fixed labels."""
        buckets = range(1, self.buckets + 1) if self.fits_cuts else ()
        return tuple(f"{self.prefix}={label}" for label in (*[f"q{b}" for b in buckets], *[text for _, text in self.labels]))

    def fixed_number(self, x: Column) -> Column:
        """Position in :attr:`items`, from 1, of the item that ``x`` has whatever the cuts are; 0 if there is none."""
        expr = F.when(self.missing(x), 0)
        for i, (rng, _) in enumerate(self.labels):
            expr = expr.when(rng.contains(x), len(self.items) - len(self.labels) + i + 1)
        return expr.otherwise(0)


@dataclass(frozen=True)
class CategoryFeature:
    """A text column passed through as its item label; listed values and NULL become ``unknown``."""

    column: str
    prefix: str
    unknown_values: tuple[str, ...] = ()
    unknown_label: str = "unknown"
    excludable: bool = True
    bins: Bins | None = None
    buckets: int = 0

    fits_cuts = False

    def label(self, x: Column, cuts: Column | None = None) -> Column:
        return F.when(x.isNull() | x.isin(*self.unknown_values), F.lit(self.unknown_label)).otherwise(x)

    def item(self, x: Column, cuts: Column | None = None) -> Column:
        return F.concat(F.lit(self.prefix + "="), self.label(x, cuts))


Feature = NumericFeature | CategoryFeature


def bucket_number(x: Column, cuts: Column, buckets: int) -> Column:
    """``1 + number of cuts strictly below x``; at most ``buckets - 1`` cuts are read."""
    if cuts is None:
        return F.lit(1)
    terms = [F.when(F.get(cuts, i) < x, 1).otherwise(0) for i in range(buckets - 1)]
    return reduce(lambda a, b: a + b, terms, F.lit(1))


def literal_cuts(values: Sequence[float] | None) -> Column:
    """A constant ``ARRAY<DOUBLE>`` of cut points."""
    return F.array(*[F.lit(float(v)) for v in (values or [])]).cast("array<double>")


# The mining route's ten features, in basket order. The item prefixes, valid
# ranges, fixed labels, the network strings that mean "unknown" and the
# reported bin bounds are the values the route has always used.
MOBILE_UNKNOWN = ("unknown", "null", "0", "16", "18", "19", "30")
NETWORK_UNKNOWN = ("unknown", "null")

DEFAULT_FEATURES: tuple[Feature, ...] = (
    NumericFeature("rate", "rate", 4, Interval(), bins=Bins("rate", 0.0, 1.0), excludable=False),
    NumericFeature("cpu", "cpu", 4, Interval(0.0, 100.0), bins=Bins("cpu", 0.0, 100.0)),
    NumericFeature(
        "distance", "distance", 0, None,
        labels=((Interval(low=100.0), "yes"), (Interval(high=100.0, high_closed=False), "no")),
    ),
    NumericFeature("temp", "temp", 4, Interval(5.0, 100.0), bins=Bins("temperature", 5.0, 100.0)),
    NumericFeature("voltage", "voltage", 3, Interval()),
    NumericFeature(
        "screen", "screen", 4, Interval(-1.0, 255.0, low_closed=False),
        labels=((Interval(-1.0, -1.0), "auto"),), bins=Bins("screen", 0.0, 255.0),
    ),
    CategoryFeature("mobile_network", "mobileNetType", MOBILE_UNKNOWN),
    CategoryFeature("network", "netType", NETWORK_UNKNOWN),
    NumericFeature("wifi_strength", "wifiStrength", 4, Interval(-100.0, 0.0), bins=Bins("wifiStrength", -100.0, 0.0)),
    NumericFeature("wifi_speed", "wifiSpeed", 4, Interval(low=0.0), bins=Bins("wifiSpeed", 0.0, INF)),
)


def cut_features(features: Iterable[Feature]) -> list[NumericFeature]:
    """Features that have fitted cut points."""
    return [f for f in features if isinstance(f, NumericFeature) and f.fits_cuts]


def is_excluded(feature: Feature, excluded) -> Column | bool:
    """Whether ``feature``'s items are left out: a Python bool for a fixed set, a Column for per-row sets."""
    if not feature.excludable:
        return False
    if isinstance(excluded, Column):
        return F.coalesce(F.array_contains(excluded, F.lit(feature.prefix)), F.lit(False))
    return feature.prefix in set(excluded or ())


def item_columns(features: Sequence[Feature], cuts: dict[str, Column], excluded=()) -> list[Column]:
    """One item column per feature (NULL where no item), honouring exclusions."""
    out = []
    for f in features:
        item = f.item(F.col(f.column), cuts.get(f.prefix))
        ex = is_excluded(f, excluded)
        if isinstance(ex, Column):
            item = F.when(~ex, item)
        elif ex:
            item = F.lit(None).cast("string")
        out.append(item)
    return out


def basket_column(features: Sequence[Feature], cuts: dict[str, Column], excluded=()) -> Column:
    """The basket: the non-NULL items in feature order."""
    return F.array_compact(F.array(*item_columns(features, cuts, excluded)))
