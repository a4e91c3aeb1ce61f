"""Raw samples: flattening, re-upload removal, the Android filter and pairing.

Pairing is skew-safe and moves every sample once. A device's samples are
ordered by ``(time, sample_id)`` and each is paired with its predecessor. The
window runs per (device, stretch of time): nearly all devices have one stretch,
and a device with very many samples has one for every :data:`STRETCH_ROWS` or
so of them, which spreads it over many tasks. Only the first sample of a later
stretch takes its predecessor from a table of one row per (device, stretch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from energy_rules.config import store
from energy_rules.schemas import SAMPLE_PAIRS

ANDROID_ID_MAX_LENGTH = 16
DEFAULT_BUCKET_SECONDS = 3600
STRETCH_ROWS = 100_000

READING_COLUMNS = (
    "distance", "cpu", "screen", "temp", "voltage", "mobile_network", "network", "wifi_strength", "wifi_speed",
)


def flat_readings(side: Column | None = None) -> list[Column]:
    """The nine readings of a raw sample (or of a pair side ``side``) as flat typed columns."""
    def c(name: str) -> Column:
        return side[name] if side is not None else F.col(name)

    android = c("android")
    return [
        c("distance_traveled").alias("distance"),
        android["cpu_usage"].alias("cpu"),
        android["screen_brightness"].alias("screen"),
        android["battery"]["temperature"].alias("temp"),
        android["battery"]["voltage"].alias("voltage"),
        android["network_info"]["mobile_network_type"].alias("mobile_network"),
        android["network_info"]["network_type"].alias("network"),
        android["network_info"]["wifi_signal_strength"].alias("wifi_strength"),
        android["network_info"]["wifi_link_speed"].alias("wifi_speed"),
    ]


def flatten_samples(samples: DataFrame) -> DataFrame:
    """Raw samples with readings pulled out of the nested ``android`` record (NULL for iOS)."""
    readings = flat_readings()
    by_name = dict(zip(READING_COLUMNS, readings))
    return samples.select(
        "sample_id", "uuid", "time", "received_at", "battery_level", "battery_state",
        by_name["distance"], "apps",
        by_name["cpu"], by_name["screen"], by_name["temp"], by_name["voltage"],
        by_name["mobile_network"], by_name["network"], by_name["wifi_strength"], by_name["wifi_speed"],
    )


def load_device_samples(samples: DataFrame) -> DataFrame:
    """Flattened samples, one row per ``sample_id`` (re-uploads repeat whole rows)."""
    return flatten_samples(samples).dropDuplicates(["sample_id"])


def one_per_sample(rows: DataFrame) -> DataFrame:
    """``rows`` without repeated rows; only the rows of samples that occur more than once are moved."""
    repeated = store(rows.groupBy("sample_id").count().where("count > 1").select("sample_id"))
    copies = rows.join(repeated, "sample_id", "left_semi").dropDuplicates(["sample_id"])
    return rows.join(repeated, "sample_id", "left_anti").unionByName(copies)


def android_only(df: DataFrame) -> DataFrame:
    """Samples whose device id has at most 16 characters (Android ids)."""
    return df.where(F.length("uuid") <= ANDROID_ID_MAX_LENGTH)


def busy_devices(samples: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """``(uuid, starts)`` of the devices with over ``stretch_rows`` samples: the times at which their later stretches start.

    Stretches start at multiples of ``bucket_seconds``. There is about one start for
    every ``stretch_rows`` samples, so the table can be sent to all tasks.
    """
    times = samples.select("uuid", F.floor(F.col("time") / F.lit(bucket_seconds)).alias("_bucket"))
    busy = times.groupBy("uuid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > stretch_rows).select("uuid")
    counts = times.join(F.broadcast(busy), "uuid").groupBy("uuid", "_bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("uuid").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.floor(before / F.lit(stretch_rows)).alias("stretch")
    starts = counts.select("uuid", "_bucket", stretch).where("stretch > 0").groupBy("uuid", "stretch").agg(
        (F.min("_bucket") * F.lit(bucket_seconds)).alias("start"))
    return starts.groupBy("uuid").agg(F.array_sort(F.collect_list("start")).alias("starts"))


def stretch_at(time: Column) -> Column:
    """The number of the stretch that ``time`` lies in, given the device's ``starts`` (NULL for a device with one stretch)."""
    return F.coalesce(F.size(F.filter("starts", lambda start: start <= time)), F.lit(0))


def with_stretch(samples: DataFrame, busy: DataFrame) -> DataFrame:
    """Add ``stretch`` to the samples; ``busy`` is the table of :func:`busy_devices`."""
    return samples.join(F.broadcast(busy), "uuid", "left").withColumn("stretch", stretch_at(F.col("time"))).drop("starts")


def pair_consecutive(samples: DataFrame, carried: list[str], bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Pair each sample with the previous one of the same device, ordered by ``(time, sample_id)``.

    ``samples`` may hold re-uploaded copies (rows equal in ``sample_id``);
    they are removed on the way, inside the same shuffle. The result has all
    input columns of the later sample plus ``prev``, a struct of
    ``time``, ``sample_id`` and the ``carried`` columns of the earlier one.
    A device's first sample gets no row.
    """
    return pair_in_stretches(samples, carried, busy_devices(samples, bucket_seconds, stretch_rows)).drop("stretch")


def pair_in_stretches(samples: DataFrame, carried: list[str], busy: DataFrame) -> DataFrame:
    """:func:`pair_consecutive` with the ``stretch`` of the later sample; rows stay distributed by ``(uuid, stretch)``."""
    prev = F.struct("time", "sample_id", *carried)
    order = Window.partitionBy("uuid", "stretch").orderBy("time", "sample_id")
    # Copies share (time, sample_id), so they sit next to each other in the window order.
    copy = F.coalesce(F.lag("sample_id").over(order) == F.col("sample_id"), F.lit(False))
    s = with_stretch(samples, busy).repartition("uuid", "stretch").withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")
    s = s.withColumn("_prev", F.lag(prev).over(order))
    last = with_stretch(samples.join(F.broadcast(busy.select("uuid")), "uuid", "left_semi"), busy).groupBy("uuid", "stretch").agg(
        F.max_by(prev, F.struct("time", "sample_id")).alias("_last"))
    carry = last.select("uuid", "stretch", F.lag("_last").over(Window.partitionBy("uuid").orderBy("stretch")).alias("_carry"))
    return (
        s.join(carry, ["uuid", "stretch"], "left")
        .withColumn("prev", F.coalesce("_prev", "_carry"))
        .where(F.col("prev").isNotNull())
        .drop("_prev", "_carry")
    )


def samples_to_pairs(samples: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Raw samples as pairs ``(uuid, prev, curr)`` of a device's consecutive samples; Android devices only, re-uploads once."""
    fields = SAMPLE_PAIRS["prev"].dataType.fieldNames()
    carried = [f for f in fields if f not in ("sample_id", "time")]
    paired = pair_consecutive(android_only(samples).select("uuid", *fields), carried, bucket_seconds)
    return paired.select(
        "uuid", F.struct(*[F.col("prev")[f].alias(f) for f in fields]).alias("prev"), F.struct(*fields).alias("curr")
    )
