"""Expected-result SQL (DuckDB dialect) for the table jobs, used by the tests.

The stored tables are registered as views under their names. Days are UTC
dates computed from epoch seconds; the default cutoff 2016-06-22 00:00 UTC
is epoch second 1466553600.
"""

_DAY = "(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER))"
CUTOFF_EPOCH = 1466553600

_RATE_COLS = (
    "sample_id, uuid, time, rate, cpu, distance, temp, voltage, screen, mobile_network, network, "
    "wifi_strength, wifi_speed, apps, model, os_version"
)

WRITE_RATES_BY_DAY_SQL = f"SELECT {_RATE_COLS}, {_DAY} AS day FROM drain_rates"

RECENT_RATES_SQL = (
    f"SELECT {_RATE_COLS}, {_DAY} AS day FROM drain_rates "
    f"WHERE time > {CUTOFF_EPOCH} AND rate >= 0 AND NOT isnan(rate)"
)

_APP_COUNTS = """
SELECT app, count(*) AS count
FROM (SELECT unnest(list_distinct(list_filter(apps, lambda a: a IS NOT NULL))) AS app FROM {source})
GROUP BY app"""

APP_COUNTS_JSON_SQL = _APP_COUNTS.format(source="drain_rates")

APP_STATS_TSV_SQL = (
    "SELECT app, count, row_number() OVER (ORDER BY app DESC) AS position FROM ("
    + _APP_COUNTS.format(source="drain_rates") + ")"
)

RECENT_APP_STATS_SQL = (
    "SELECT app, count, row_number() OVER (ORDER BY app DESC) AS position FROM ("
    + _APP_COUNTS.format(source=f"(SELECT * FROM drain_rates WHERE time > {CUTOFF_EPOCH} AND rate >= 0 AND NOT isnan(rate))")
    + ")"
)

_FLAT_SAMPLE_COLS = """sample_id, uuid, time, received_at, battery_level, battery_state,
  distance_traveled AS distance, apps,
  android.cpu_usage AS cpu, android.screen_brightness AS screen,
  android.battery.temperature AS temp, android.battery.voltage AS voltage,
  android.network_info.mobile_network_type AS mobile_network, android.network_info.network_type AS network,
  android.network_info.wifi_signal_strength AS wifi_strength, android.network_info.wifi_link_speed AS wifi_speed"""

LOAD_DEVICE_SAMPLES_SQL = f"SELECT DISTINCT ON (sample_id) {_FLAT_SAMPLE_COLS} FROM device_samples ORDER BY sample_id"

# Registration of each device valid at a time: per (uuid, time) the greatest
# (model, os_version) with NULL lowest, then the latest time at or before.
_REGS = """
regs AS (
  SELECT uuid, time, model, os_version FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid, time
                                 ORDER BY model DESC NULLS LAST, os_version DESC NULLS LAST) AS k
    FROM registrations
  ) WHERE k = 1
)"""

_RATES_FROM_PAIRS = """
rated AS (
  SELECT p.sample_id, p.uuid, p.time,
         (p.prev_level - p.level) / CAST(p.time - p.prev_time AS DOUBLE) AS rate,
         p.cpu, p.distance, p.temp, p.voltage, p.screen, p.mobile_network, p.network, p.wifi_strength, p.wifi_speed,
         list_sort(list_distinct(list_concat(coalesce(p.prev_apps, CAST([] AS VARCHAR[])), coalesce(p.apps, CAST([] AS VARCHAR[]))))) AS apps
  FROM flat p WHERE p.time <> p.prev_time
),
joined AS (
  SELECT r.*, g.model, g.os_version FROM rated r ASOF LEFT JOIN regs g ON r.uuid = g.uuid AND r.time >= g.time
)"""

_FLAT_PAIRS = """
flat AS (
  SELECT uuid, curr.sample_id AS sample_id, curr.time AS time, curr.battery_level AS level, curr.apps AS apps,
         curr.distance_traveled AS distance, curr.android.cpu_usage AS cpu, curr.android.screen_brightness AS screen,
         curr.android.battery.temperature AS temp, curr.android.battery.voltage AS voltage,
         curr.android.network_info.mobile_network_type AS mobile_network, curr.android.network_info.network_type AS network,
         curr.android.network_info.wifi_signal_strength AS wifi_strength, curr.android.network_info.wifi_link_speed AS wifi_speed,
         prev.sample_id AS prev_sample_id, prev.time AS prev_time, prev.battery_level AS prev_level, prev.apps AS prev_apps
  FROM (SELECT DISTINCT * FROM sample_pairs)
)"""

PAIRS_TO_RATES_SQL = (
    "WITH" + _REGS + "," + _FLAT_PAIRS + "," + _RATES_FROM_PAIRS
    + f" SELECT {_RATE_COLS}, {_DAY} AS day FROM joined"
)

_SAMPLE_PAIRS = f"""
samples AS (
  SELECT DISTINCT ON (sample_id) {_FLAT_SAMPLE_COLS} FROM device_samples WHERE length(uuid) <= 16
),
flat AS (
  SELECT * FROM (
    SELECT uuid, sample_id, time, battery_level AS level, apps, distance, cpu, screen, temp, voltage,
           mobile_network, network, wifi_strength, wifi_speed,
           lag(sample_id) OVER w AS prev_sample_id, lag(time) OVER w AS prev_time,
           lag(battery_level) OVER w AS prev_level, lag(apps) OVER w AS prev_apps
    FROM samples WINDOW w AS (PARTITION BY uuid ORDER BY time, sample_id)
  ) WHERE prev_sample_id IS NOT NULL
)"""

SAMPLES_TO_RATES_SQL = (
    "WITH" + _REGS + "," + _SAMPLE_PAIRS + "," + _RATES_FROM_PAIRS
    + f" SELECT {_RATE_COLS}, {_DAY} AS day FROM joined"
)

SAMPLES_TO_RECENT_RATES_SQL = (
    "WITH" + _REGS + "," + _SAMPLE_PAIRS + "," + _RATES_FROM_PAIRS
    + f" SELECT {_RATE_COLS}, {_DAY} AS day FROM joined WHERE time > {CUTOFF_EPOCH} AND rate >= 0 AND NOT isnan(rate)"
)

ATTACH_REGISTRATIONS_SQL = "WITH" + _REGS + """,
pairs AS (SELECT uuid, prev.sample_id AS prev_sample_id, curr.sample_id AS curr_sample_id, curr.time AS curr_time
          FROM (SELECT DISTINCT * FROM sample_pairs))
SELECT p.uuid, p.prev_sample_id, p.curr_sample_id, p.curr_time, g.uuid IS NOT NULL AS registered, g.model, g.os_version
FROM pairs p ASOF LEFT JOIN regs g ON p.uuid = g.uuid AND p.curr_time >= g.time"""

PAIR_RATE_QUALITY_SQL = "WITH" + _REGS + "," + _FLAT_PAIRS + """,
judged AS (
  SELECT f.uuid, f.time, f.prev_time,
         CASE WHEN f.time <> f.prev_time THEN (f.prev_level - f.level) / CAST(f.time - f.prev_time AS DOUBLE) END AS rate,
         g.uuid IS NOT NULL AS registered
  FROM flat f ASOF LEFT JOIN regs g ON f.uuid = g.uuid AND f.time >= g.time
)
SELECT count(*) AS pairs,
       count_if(time = prev_time) AS zero_elapsed,
       count_if(time < prev_time) AS negative_elapsed,
       count_if(time <> prev_time AND rate IS NULL) AS null_rate,
       count_if(time <> prev_time AND rate < 0) AS negative_rate,
       count_if(time <> prev_time AND rate = 0) AS zero_rate,
       count_if(time <> prev_time AND NOT registered) AS unregistered,
       count_if(length(uuid) > 16) AS non_android
FROM judged"""

# A number as Java reads it: optional sign, digits with an optional point
# (digits on at least one side), optional exponent, optional d/f suffix; or NaN / Infinity.
_NUMBER = r"^[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|Infinity)$"
_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _num_ok(expr: str) -> str:
    return f"coalesce(regexp_matches(regexp_replace({expr}, '{_TRIM}', '', 'g'), '{_NUMBER}'), false)"


def _num(expr: str) -> str:
    return f"TRY_CAST(regexp_replace(regexp_replace({expr}, '{_TRIM}', '', 'g'), '[dDfF]$', '') AS DOUBLE)"


_SPLIT = f"""
split AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, '{_TRIM}', '', 'g'), ';') AS f FROM feature_lines
),
judged AS (
  SELECT *, len(f) >= 10 AND {' AND '.join(_num_ok(f'f[{i}]') for i in (1, 2, 3, 4, 5, 6, 9, 10))} AS ok FROM split
)"""

PARSE_FEATURE_LINES_SQL = "WITH" + _SPLIT + f"""
SELECT file_name, line_no, {_num('f[1]')} AS rate, {_num('f[2]')} AS cpu, {_num('f[3]')} AS distance,
       {_num('f[4]')} AS temp, {_num('f[5]')} AS voltage, {_num('f[6]')} AS screen,
       f[7] AS mobile_network, f[8] AS network, {_num('f[9]')} AS wifi_strength, {_num('f[10]')} AS wifi_speed
FROM judged WHERE ok"""

QUARANTINE_FEATURE_LINES_SQL = "WITH" + _SPLIT + " SELECT file_name, line_no, line FROM judged WHERE NOT ok"

RESOLVE_MINING_REQUESTS_SQL = f"""
WITH p AS (
  SELECT request_id, application_name IS NOT NULL AS accepted, application_name,
         CASE WHEN {_num_ok('min_support')} THEN {_num('min_support')} ELSE 0.01 END AS s,
         CASE WHEN {_num_ok('min_confidence')} THEN {_num('min_confidence')} ELSE 0.5 END AS c,
         CASE WHEN excluded IS NULL THEN CAST([] AS VARCHAR[])
              ELSE list_sort(list_distinct(list_filter(string_split(regexp_replace(excluded, '{_TRIM}', '', 'g'), ','),
                                                       lambda x: x <> ''))) END AS ex
  FROM mining_requests
)
SELECT request_id, accepted,
       accepted AND coalesce(s >= 0 AND s <= 1 AND NOT isnan(s), false)
                AND coalesce(c >= 0 AND c <= 1 AND NOT isnan(c), false) AS runnable,
       CASE WHEN accepted THEN application_name END AS application_name,
       CASE WHEN accepted THEN s END AS min_support,
       CASE WHEN accepted THEN c END AS min_confidence,
       CASE WHEN accepted THEN ex ELSE CAST([] AS VARCHAR[]) END AS excluded
FROM p"""
