"""Declared schemas of the stored tables and of the job outputs."""

from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_APPS = T.ArrayType(T.StringType())


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


ANDROID = T.StructType([
    _f("cpu_usage", _D),
    _f("screen_brightness", _D),
    _f("battery", T.StructType([_f("temperature", _D), _f("voltage", _D)])),
    _f("network_info", T.StructType([
        _f("mobile_network_type", _S),
        _f("network_type", _S),
        _f("wifi_signal_strength", _I),
        _f("wifi_link_speed", _I),
    ])),
])

DEVICE_SAMPLES = T.StructType([
    _f("sample_id", _L),
    _f("uuid", _S),
    _f("time", _L),
    _f("received_at", T.TimestampType()),
    _f("battery_level", _D),
    _f("battery_state", _S),
    _f("distance_traveled", _D),
    _f("apps", _APPS),
    _f("android", ANDROID),
])

PAIR_SIDE = T.StructType([
    _f("sample_id", _L),
    _f("time", _L),
    _f("battery_level", _D),
    _f("battery_state", _S),
    _f("distance_traveled", _D),
    _f("apps", _APPS),
    _f("android", ANDROID),
])

SAMPLE_PAIRS = T.StructType([
    _f("uuid", _S),
    _f("prev", PAIR_SIDE),
    _f("curr", PAIR_SIDE),
])

DRAIN_RATES = T.StructType([
    _f("sample_id", _L),
    _f("uuid", _S),
    _f("time", _L),
    _f("rate", _D),
    _f("cpu", _D),
    _f("distance", _D),
    _f("temp", _D),
    _f("voltage", _D),
    _f("screen", _D),
    _f("mobile_network", _S),
    _f("network", _S),
    _f("wifi_strength", _I),
    _f("wifi_speed", _I),
    _f("apps", _APPS),
    _f("model", _S),
    _f("os_version", _S),
])

RATES_BY_DAY = T.StructType(DRAIN_RATES.fields + [_f("day", T.DateType())])

REGISTRATIONS = T.StructType([
    _f("uuid", _S),
    _f("time", _L),
    _f("model", _S),
    _f("os_version", _S),
    _f("platform", _S),
])

FEATURE_LINES = T.StructType([
    _f("file_name", _S),
    _f("line_no", _L),
    _f("line", _S),
])

MINING_REQUESTS = T.StructType([
    _f("request_id", _L),
    _f("received_at", T.TimestampType()),
    _f("application_name", _S),
    _f("min_support", _S),
    _f("min_confidence", _S),
    _f("excluded", _S),
])

FLAT_SAMPLES = T.StructType([
    _f("sample_id", _L),
    _f("uuid", _S),
    _f("time", _L),
    _f("received_at", T.TimestampType()),
    _f("battery_level", _D),
    _f("battery_state", _S),
    _f("distance", _D),
    _f("apps", _APPS),
    _f("cpu", _D),
    _f("screen", _D),
    _f("temp", _D),
    _f("voltage", _D),
    _f("mobile_network", _S),
    _f("network", _S),
    _f("wifi_strength", _I),
    _f("wifi_speed", _I),
])

TABLES = {
    "device_samples": DEVICE_SAMPLES,
    "rate_samples": DEVICE_SAMPLES,
    "sample_pairs": SAMPLE_PAIRS,
    "drain_rates": DRAIN_RATES,
    "registrations": REGISTRATIONS,
    "feature_lines": FEATURE_LINES,
    "mining_requests": MINING_REQUESTS,
}
