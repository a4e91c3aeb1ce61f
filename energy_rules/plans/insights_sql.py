"""Expected results of the insight jobs, as DuckDB SQL over the same tables."""

from energy_rules.plans.table_sql import SAMPLES_TO_RATES_SQL

APP_DRAIN_IMPACT_SQL = """
WITH kept AS (
    SELECT sample_id, any_value(rate) AS rate, any_value(apps) AS apps
    FROM drain_rates WHERE rate >= 0 AND NOT isnan(rate) GROUP BY sample_id
), ranked AS (SELECT rate, row_number() OVER (ORDER BY rate) AS r, count(*) OVER () AS n FROM kept),
cut AS (SELECT rate AS c FROM ranked WHERE r = ceil(0.75 * n)),
marked AS (SELECT apps, rate > c AS high FROM kept, cut),
total AS (SELECT count(*) AS n, count(*) FILTER (high) AS h FROM marked),
held AS (SELECT unnest(list_distinct(apps)) AS app, high FROM marked),
by_app AS (SELECT app, count(*) AS w, count(*) FILTER (high) AS hw FROM held WHERE app IS NOT NULL GROUP BY app HAVING count(*) >= 100),
shares AS (
    SELECT app, w AS rates_with, n - w AS rates_without, hw::DOUBLE / w AS high_with,
        CASE WHEN n > w THEN (h - hw)::DOUBLE / (n - w) END AS high_without
    FROM by_app, total
)
SELECT *, high_with - high_without AS impact,
    row_number() OVER (ORDER BY high_with - high_without DESC NULLS LAST, app) AS position
FROM shares
"""

DEVICE_RATE_OUTLIERS_SQL = f"""
WITH rates AS ({SAMPLES_TO_RATES_SQL}),
kept AS (
    SELECT uuid, lower(regexp_replace(model, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS model, rate
    FROM rates WHERE rate >= 0 AND NOT isnan(rate)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY uuid, model ORDER BY rate) AS r, count(*) OVER (PARTITION BY uuid, model) AS n
    FROM kept WHERE model <> ''
),
devices AS (SELECT uuid, model, n AS rates, rate AS device_median FROM placed WHERE r = ceil(0.5 * n) AND n >= 10),
models AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY device_median) AS r, count(*) OVER (PARTITION BY model) AS n FROM devices
),
medians AS (SELECT model, n AS model_devices, device_median AS model_median FROM models WHERE r = ceil(0.5 * n))
SELECT uuid, model, rates, device_median, model_devices, model_median
FROM devices JOIN medians USING (model) WHERE device_median > 2 * model_median
"""

DRAIN_BY_BATTERY_STATE_SQL = """
WITH rates AS (SELECT sample_id, any_value(rate) AS rate FROM drain_rates GROUP BY sample_id),
latest AS (
    SELECT sample_id, battery_state FROM rate_samples
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY received_at DESC) = 1
),
rated AS (
    SELECT coalesce(battery_state, 'unknown') AS battery_state, CASE WHEN NOT isnan(rate) THEN rate END AS rate
    FROM rates LEFT JOIN latest USING (sample_id)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY battery_state ORDER BY rate NULLS LAST) AS r,
        count(rate) OVER (PARTITION BY battery_state) AS n
    FROM rated
)
SELECT battery_state, count(rate) AS rates, count(*) - count(rate) AS missing,
    max(rate) FILTER (r = ceil(0.25 * n)) AS q1, max(rate) FILTER (r = ceil(0.5 * n)) AS q2, max(rate) FILTER (r = ceil(0.75 * n)) AS q3
FROM placed GROUP BY battery_state
"""

EXPORT_APP_FEATURES_SQL = """
SELECT rate, coalesce(cpu, 'NaN') AS cpu, coalesce(distance, 'NaN') AS distance, coalesce(temp, 'NaN') AS temp,
    coalesce(voltage, 'NaN') AS voltage, coalesce(screen, 'NaN') AS screen,
    coalesce(mobile_network, 'null') AS mobile_network, coalesce(network, 'null') AS network,
    coalesce(wifi_strength::DOUBLE, 'NaN') AS wifi_strength, coalesce(wifi_speed::DOUBLE, 'NaN') AS wifi_speed
FROM drain_rates
WHERE list_contains(apps, 'com.pelliq.chat') AND rate >= 0 AND NOT isnan(rate)
    AND time >= epoch(DATE '2016-08-26') AND time < epoch(DATE '2016-10-04')
    AND NOT coalesce(isinf(rate), false) AND NOT coalesce(isinf(cpu), false) AND NOT coalesce(isinf(distance), false)
    AND NOT coalesce(isinf(temp), false) AND NOT coalesce(isinf(voltage), false) AND NOT coalesce(isinf(screen), false)
    AND NOT regexp_matches(concat(mobile_network, network), '[;\\r\\n]')
"""
