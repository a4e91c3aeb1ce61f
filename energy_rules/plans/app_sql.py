"""Expected-result SQL (DuckDB dialect) for the one-app mining chain, used by the tests.

Each constant states a job's result over the stored tables registered as
views under their names, for the default app, support 0.01, confidence 0.5
and no exclusions. Cuts are exact: the value at rank
``ceil(((1.0 / b) * i) * n)``. Itemsets come from a CUBE over the ten item
columns (a basket holds at most one item per feature).
"""

APP = "com.pelliq.chat"

# The cohort and its ten-feature record.
_COHORT = f"""
cohort AS (SELECT * FROM drain_rates WHERE list_contains(apps, '{APP}')),
feats AS (
  SELECT sample_id, rate, cpu, distance, temp, voltage, screen, mobile_network, network,
         CAST(wifi_strength AS DOUBLE) AS wifi_strength, CAST(wifi_speed AS DOUBLE) AS wifi_speed
  FROM cohort
)"""

# Values that feed each feature's cuts, with the feature's bucket count.
_POPULATION = """
pop AS (
  SELECT 'rate' AS feature, 4 AS b, rate AS v FROM feats WHERE rate IS NOT NULL AND NOT isnan(rate)
  UNION ALL SELECT 'cpu', 4, cpu FROM feats WHERE NOT isnan(cpu) AND cpu >= 0 AND cpu <= 100
  UNION ALL SELECT 'temp', 4, temp FROM feats WHERE NOT isnan(temp) AND temp >= 5 AND temp <= 100
  UNION ALL SELECT 'voltage', 3, voltage FROM feats WHERE voltage IS NOT NULL AND NOT isnan(voltage)
  UNION ALL SELECT 'screen', 4, screen FROM feats WHERE NOT isnan(screen) AND screen > -1 AND screen <= 255
  UNION ALL SELECT 'wifiStrength', 4, wifi_strength FROM feats WHERE NOT isnan(wifi_strength) AND wifi_strength >= -100 AND wifi_strength <= 0
  UNION ALL SELECT 'wifiSpeed', 4, wifi_speed FROM feats WHERE NOT isnan(wifi_speed) AND wifi_speed >= 0
),
ranked AS (
  SELECT feature, b, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY feature) AS n
  FROM pop
),
targets AS (
  SELECT f.feature, g.i, CAST(ceil(((1.0::DOUBLE / f.b) * g.i) * f.n) AS BIGINT) AS r
  FROM (SELECT DISTINCT feature, b, n FROM ranked) f, range(1, 4) AS g(i)
  WHERE g.i < f.b
),
fitted AS (
  SELECT t.feature, list(k.v ORDER BY t.i) AS cuts
  FROM targets t JOIN ranked k ON k.feature = t.feature AND k.rn = t.r
  GROUP BY t.feature
),
names AS (SELECT * FROM (VALUES ('rate'), ('cpu'), ('temp'), ('voltage'), ('screen'), ('wifiStrength'), ('wifiSpeed')) AS x(feature)),
cuts AS (
  SELECT names.feature, coalesce(fitted.cuts, CAST([] AS DOUBLE[])) AS cuts
  FROM names LEFT JOIN fitted USING (feature)
),
cw AS (
  SELECT max(CASE WHEN feature = 'rate' THEN cuts END) AS c_rate,
         max(CASE WHEN feature = 'cpu' THEN cuts END) AS c_cpu,
         max(CASE WHEN feature = 'temp' THEN cuts END) AS c_temp,
         max(CASE WHEN feature = 'voltage' THEN cuts END) AS c_voltage,
         max(CASE WHEN feature = 'screen' THEN cuts END) AS c_screen,
         max(CASE WHEN feature = 'wifiStrength' THEN cuts END) AS c_ws,
         max(CASE WHEN feature = 'wifiSpeed' THEN cuts END) AS c_wsp
  FROM cuts
)"""

# One item column per feature, NULL where the feature gives no item.
_ITEMS = """
items AS (
  SELECT sample_id,
    CASE WHEN rate IS NULL OR isnan(rate) THEN NULL
         ELSE 'rate=q' || (1 + len(list_filter(c_rate, lambda c: c < rate))) END AS i_rate,
    CASE WHEN NOT isnan(cpu) AND cpu >= 0 AND cpu <= 100
         THEN 'cpu=q' || (1 + len(list_filter(c_cpu, lambda c: c < cpu))) END AS i_cpu,
    CASE WHEN distance IS NULL OR isnan(distance) THEN NULL
         WHEN distance >= 100 THEN 'distance=yes' ELSE 'distance=no' END AS i_distance,
    CASE WHEN NOT isnan(temp) AND temp >= 5 AND temp <= 100
         THEN 'temp=q' || (1 + len(list_filter(c_temp, lambda c: c < temp))) END AS i_temp,
    CASE WHEN voltage IS NULL OR isnan(voltage) THEN NULL
         ELSE 'voltage=q' || (1 + len(list_filter(c_voltage, lambda c: c < voltage))) END AS i_voltage,
    CASE WHEN screen IS NULL OR isnan(screen) THEN NULL
         WHEN screen = -1 THEN 'screen=auto'
         WHEN screen > -1 AND screen <= 255 THEN 'screen=q' || (1 + len(list_filter(c_screen, lambda c: c < screen))) END AS i_screen,
    'mobileNetType=' || CASE WHEN mobile_network IS NULL OR mobile_network IN ('unknown', 'null', '0', '16', '18', '19', '30')
                             THEN 'unknown' ELSE mobile_network END AS i_mobile,
    'netType=' || CASE WHEN network IS NULL OR network IN ('unknown', 'null') THEN 'unknown' ELSE network END AS i_net,
    CASE WHEN NOT isnan(wifi_strength) AND wifi_strength >= -100 AND wifi_strength <= 0
         THEN 'wifiStrength=q' || (1 + len(list_filter(c_ws, lambda c: c < wifi_strength))) END AS i_ws,
    CASE WHEN NOT isnan(wifi_speed) AND wifi_speed >= 0
         THEN 'wifiSpeed=q' || (1 + len(list_filter(c_wsp, lambda c: c < wifi_speed))) END AS i_wsp
  FROM feats, cw
)"""

_ITEM_COLS = "i_rate, i_cpu, i_distance, i_temp, i_voltage, i_screen, i_mobile, i_net, i_ws, i_wsp"
_ITEM_LIST = "[" + _ITEM_COLS + "]"

_MINING = f"""
nb AS (SELECT count(*) AS n FROM feats),
cubed AS (
  SELECT {_ITEM_COLS},
         grouping(i_rate) AS g0, grouping(i_cpu) AS g1, grouping(i_distance) AS g2, grouping(i_temp) AS g3,
         grouping(i_voltage) AS g4, grouping(i_screen) AS g5, grouping(i_mobile) AS g6, grouping(i_net) AS g7,
         grouping(i_ws) AS g8, grouping(i_wsp) AS g9, count(*) AS freq
  FROM items GROUP BY CUBE ({_ITEM_COLS})
),
itemsets AS (
  SELECT list_sort(list_filter({_ITEM_LIST}, lambda x: x IS NOT NULL)) AS items, freq
  FROM cubed, nb
  WHERE (g0 = 1 OR i_rate IS NOT NULL) AND (g1 = 1 OR i_cpu IS NOT NULL) AND (g2 = 1 OR i_distance IS NOT NULL)
    AND (g3 = 1 OR i_temp IS NOT NULL) AND (g4 = 1 OR i_voltage IS NOT NULL) AND (g5 = 1 OR i_screen IS NOT NULL)
    AND (g6 = 1 OR i_mobile IS NOT NULL) AND (g7 = 1 OR i_net IS NOT NULL) AND (g8 = 1 OR i_ws IS NOT NULL)
    AND (g9 = 1 OR i_wsp IS NOT NULL)
    AND g0 + g1 + g2 + g3 + g4 + g5 + g6 + g7 + g8 + g9 < 10
    AND freq >= ceil(0.01::DOUBLE * n)
),
rules AS (
  SELECT list_filter(s.items, lambda y: y <> x.item) AS antecedent, x.item AS consequent,
         s.freq::DOUBLE / a.freq::DOUBLE AS confidence,
         s.freq::DOUBLE / nb.n AS support,
         (s.freq::DOUBLE / a.freq::DOUBLE) / (one.freq::DOUBLE / nb.n) AS lift
  FROM itemsets s
  CROSS JOIN LATERAL (SELECT unnest(s.items) AS item) x
  JOIN itemsets a ON a.items = list_filter(s.items, lambda y: y <> x.item)
  JOIN itemsets one ON one.items = [x.item]
  CROSS JOIN nb
  WHERE len(s.items) >= 2 AND s.freq::DOUBLE / a.freq::DOUBLE >= 0.5
),
target AS (SELECT antecedent, consequent, confidence FROM rules WHERE starts_with(consequent, 'rate=')),
pruned AS (
  SELECT * FROM target r
  WHERE NOT EXISTS (
    SELECT 1 FROM target g
    WHERE g.consequent = r.consequent AND g.confidence = r.confidence
      AND len(g.antecedent) < len(r.antecedent) AND list_has_all(r.antecedent, g.antecedent)
  )
)"""

_CHAIN = "WITH" + _COHORT + "," + _POPULATION + "," + _ITEMS + "," + _MINING

APP_COHORT_SQL = f"SELECT * FROM drain_rates WHERE list_contains(apps, '{APP}')"

APP_FEATURES_SQL = "WITH" + _COHORT + " SELECT * FROM feats"

QUANTILE_CUTS_SQL = "WITH" + _COHORT + "," + _POPULATION + " SELECT feature, cuts FROM cuts"

QUANTILE_POPULATION_SIZES_SQL = "WITH" + _COHORT + """
SELECT feature, count_if(valid) AS valid, count_if(missing) AS missing, count_if(NOT valid AND NOT missing) AS invalid
FROM (
  SELECT 'rate' AS feature, coalesce(isnan(rate), true) AS missing, coalesce(NOT isnan(rate), false) AS valid FROM feats
  UNION ALL SELECT 'cpu', coalesce(isnan(cpu), true), coalesce(NOT isnan(cpu) AND cpu >= 0 AND cpu <= 100, false) FROM feats
  UNION ALL SELECT 'temp', coalesce(isnan(temp), true), coalesce(NOT isnan(temp) AND temp >= 5 AND temp <= 100, false) FROM feats
  UNION ALL SELECT 'voltage', coalesce(isnan(voltage), true), coalesce(NOT isnan(voltage), false) FROM feats
  UNION ALL SELECT 'screen', coalesce(isnan(screen), true), coalesce(NOT isnan(screen) AND screen > -1 AND screen <= 255, false) FROM feats
  UNION ALL SELECT 'wifiStrength', coalesce(isnan(wifi_strength), true),
                   coalesce(NOT isnan(wifi_strength) AND wifi_strength >= -100 AND wifi_strength <= 0, false) FROM feats
  UNION ALL SELECT 'wifiSpeed', coalesce(isnan(wifi_speed), true), coalesce(NOT isnan(wifi_speed) AND wifi_speed >= 0, false) FROM feats
) GROUP BY feature"""

BUILD_BASKETS_SQL = "WITH" + _COHORT + "," + _POPULATION + "," + _ITEMS + f"""
SELECT sample_id, list_filter({_ITEM_LIST}, lambda x: x IS NOT NULL) AS items FROM items"""

ENCODE_FEATURES_SQL = "WITH" + _COHORT + "," + _POPULATION + "," + _ITEMS + """
SELECT sample_id, i_rate AS rate_item, i_cpu AS cpu_item, i_distance AS distance_item, i_temp AS temp_item,
       i_voltage AS voltage_item, i_screen AS screen_item, i_mobile AS mobile_network_item, i_net AS network_item,
       i_ws AS wifi_strength_item, i_wsp AS wifi_speed_item
FROM items"""

FEATURE_ITEM_COUNTS_SQL = "WITH" + _COHORT + "," + _POPULATION + "," + _ITEMS + f"""
SELECT item, count(*) AS baskets FROM (SELECT unnest(list_filter({_ITEM_LIST}, lambda x: x IS NOT NULL)) AS item FROM items)
GROUP BY item"""

BIN_EDGES_SQL = "WITH" + _COHORT + "," + _POPULATION + """
SELECT bin_name, edges FROM (
  SELECT 'rate' AS bin_name, [0.0::DOUBLE] || c_rate || [1.0::DOUBLE] AS edges FROM cw
  UNION ALL SELECT 'cpu', [0.0::DOUBLE] || c_cpu || [100.0::DOUBLE] FROM cw
  UNION ALL SELECT 'temperature', [5.0::DOUBLE] || c_temp || [100.0::DOUBLE] FROM cw
  UNION ALL SELECT 'screen', [0.0::DOUBLE] || c_screen || [255.0::DOUBLE] FROM cw
  UNION ALL SELECT 'wifiStrength', [-100.0::DOUBLE] || c_ws || [0.0::DOUBLE] FROM cw
  UNION ALL SELECT 'wifiSpeed', [0.0::DOUBLE] || c_wsp || ['Infinity'::DOUBLE] FROM cw
)"""

FREQUENT_ITEMSETS_SQL = _CHAIN + " SELECT items, freq FROM itemsets"

ASSOCIATION_RULES_SQL = _CHAIN + " SELECT antecedent, consequent, confidence, support, lift FROM rules"

TARGET_RULES_SQL = _CHAIN + " SELECT antecedent, consequent, confidence FROM target"

APP_DRAIN_RULES_SQL = _CHAIN + """
SELECT antecedent, consequent, confidence,
       row_number() OVER (ORDER BY confidence DESC, consequent, antecedent) AS position
FROM pruned"""

# The same chain over the recent, non-negative slice (after 2016-06-22 00:00 UTC).
MINE_RECENT_APP_RULES_SQL = APP_DRAIN_RULES_SQL.replace(
    f"cohort AS (SELECT * FROM drain_rates WHERE list_contains(apps, '{APP}'))",
    f"cohort AS (SELECT * FROM drain_rates WHERE list_contains(apps, '{APP}') "
    "AND time > 1466553600 AND rate >= 0 AND NOT isnan(rate))",
)
