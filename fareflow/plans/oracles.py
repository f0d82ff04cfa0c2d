"""DuckDB SQL that states independently what some jobs return.

Each constant is a complete query over views named after the tables
(``ride_history``, ``ride_feed``, ``model_store``).  The tests run them in
DuckDB and compare with the Spark jobs.
"""

# History rows typed with the lenient rules: trimmed text; numbers must be
# plain finite decimals; times are yyyy-MM-dd[( |T)HH:mm[:ss[.f]]][Z|+-HH:mm],
# UTC unless an offset is given.
_TYPED_HISTORY = r"""
WITH trimmed AS (
  SELECT *,
    regexp_replace(driver_id, '^\s+|\s+$', '', 'g') AS dr_t,
    regexp_replace(distance_km, '^\s+|\s+$', '', 'g') AS d_t,
    regexp_replace(fare_amount, '^\s+|\s+$', '', 'g') AS f_t,
    regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS ts_t
  FROM ride_history),
parts AS (
  SELECT *,
    CASE WHEN regexp_matches(dr_t, '^[+-]?[0-9]+$') THEN TRY_CAST(dr_t AS INTEGER) END AS driver,
    CASE WHEN regexp_matches(d_t, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(d_t AS DOUBLE) END AS d0,
    CASE WHEN regexp_matches(f_t, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(f_t AS DOUBLE) END AS f0,
    regexp_matches(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AS ts_ok,
    regexp_extract(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) AS g1,
    regexp_extract(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) AS g2,
    regexp_extract(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) AS g3,
    regexp_extract(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) AS g4
  FROM trimmed),
typed AS (
  SELECT trip_id, driver_id, distance_km, fare_amount, "timestamp", driver,
    CASE WHEN isfinite(d0) THEN d0 END AS distance,
    CASE WHEN isfinite(f0) THEN f0 END AS fare,
    CASE WHEN ts_ok THEN TRY_CAST(g1 || 'T' || coalesce(nullif(g2, ''), '00:00')
      || coalesce(nullif(g3, ''), ':00') || coalesce(nullif(g4, ''), 'Z') AS TIMESTAMPTZ) END AS event_time
  FROM parts),
timed AS (
  SELECT event_time, event_time AT TIME ZONE 'UTC' AS local_time, fare FROM typed
  WHERE fare IS NOT NULL AND event_time IS NOT NULL)
"""

FARE_LINE_OVER_VALID_HISTORY = _TYPED_HISTORY + """
SELECT term, coefficient FROM (
  SELECT coalesce(regr_slope(fare, distance), 0) AS b,
         avg(fare) - coalesce(regr_slope(fare, distance), 0) * avg(distance) AS a
  FROM typed WHERE distance IS NOT NULL AND fare IS NOT NULL)
CROSS JOIN LATERAL (VALUES ('intercept', a), ('distance_km', b)) v(term, coefficient)
"""

HOURLY_HISTORY_FARE_PROFILE = _TYPED_HISTORY + """
SELECT CAST(hour(local_time) AS INTEGER) AS hour_of_day, count(*) AS rides, avg(fare) AS avg_fare,
       count(DISTINCT CAST(local_time AS DATE)) AS days
FROM timed GROUP BY 1
"""

FARE_LINE_PER_HISTORY_DAY = _TYPED_HISTORY + """
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS rides,
       CASE WHEN var_pop(distance) > 0 THEN covar_pop(fare, distance) / var_pop(distance) ELSE 0 END AS slope,
       avg(fare) - (CASE WHEN var_pop(distance) > 0 THEN covar_pop(fare, distance) / var_pop(distance) ELSE 0 END) * avg(distance) AS intercept
FROM typed WHERE distance IS NOT NULL AND fare IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1
"""

FARE_LINE_PER_DRIVER = _TYPED_HISTORY + """
SELECT driver AS driver_id, count(*) AS rides,
       CASE WHEN var_pop(distance) > 0 THEN covar_pop(fare, distance) / var_pop(distance) ELSE 0 END AS slope,
       avg(fare) - (CASE WHEN var_pop(distance) > 0 THEN covar_pop(fare, distance) / var_pop(distance) ELSE 0 END) * avg(distance) AS intercept
FROM typed WHERE driver IS NOT NULL AND distance IS NOT NULL AND fare IS NOT NULL
GROUP BY 1
"""

HISTORY_TUMBLING_WINDOWS = _TYPED_HISTORY + """
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, avg(fare) AS avg_fare,
       CAST(hour(ws AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(minute(ws AT TIME ZONE 'UTC') AS INTEGER) AS minute_of_hour, count(*) AS n_rides
FROM (SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS ws, fare FROM timed)
GROUP BY ws
"""

HISTORY_REJECTS_WITH_REASON = _TYPED_HISTORY + """
SELECT trip_id, driver_id, distance_km, fare_amount, "timestamp", reason FROM (
  SELECT *, CASE
    WHEN coalesce(trip_id = 'trip_id' AND driver_id = 'driver_id' AND distance_km = 'distance_km'
                  AND fare_amount = 'fare_amount' AND "timestamp" = 'timestamp', false) THEN 'header'
    WHEN trip_id IS NULL OR regexp_replace(trip_id, '^\\s+|\\s+$', '', 'g') = '' THEN 'no_trip_id'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN distance IS NULL THEN 'bad_distance'
    WHEN fare IS NULL THEN 'bad_fare' END AS reason
  FROM typed)
WHERE reason IS NOT NULL
"""

MODEL_STORE_CURRENT_SAVES = """
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY path) AS saves,
         row_number() OVER (PARTITION BY path ORDER BY saved_at DESC, model_id DESC) AS rn,
         CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.paramMap.labelCol') END AS label
  FROM model_store)
SELECT path, saves, model_id AS current_model_id, saved_at AS current_saved_at,
       coalesce(is_object AND intercept IS NOT NULL AND coefficients IS NOT NULL
         AND ((label = 'fare_amount' AND len(coefficients) = 1) OR (label = 'avg_fare' AND len(coefficients) = 2)), false) AS complete,
       CASE WHEN coalesce(is_object AND intercept IS NOT NULL AND coefficients IS NOT NULL
         AND ((label = 'fare_amount' AND len(coefficients) = 1) OR (label = 'avg_fare' AND len(coefficients) = 2)), false)
         THEN 'load' ELSE 'fit' END AS action
FROM ranked WHERE rn = 1
"""

FEED_VALUES_DELIVERED_TWICE = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ride_feed GROUP BY value HAVING count(*) > 1
"""

TYPED_HISTORY_FIELDS = _TYPED_HISTORY + """
SELECT trip_id, driver_id, distance_km, fare_amount, "timestamp", driver, distance, fare, event_time FROM typed
"""

ACCEPTED_HISTORY_RIDES = _TYPED_HISTORY + r"""
SELECT lower(regexp_replace(trip_id, '^\s+|\s+$', '', 'g')) AS trip_id, driver AS driver_id,
       distance AS distance_km, fare AS fare_amount, event_time
FROM typed
WHERE NOT coalesce(trip_id = 'trip_id' AND driver_id = 'driver_id' AND distance_km = 'distance_km'
                   AND fare_amount = 'fare_amount' AND "timestamp" = 'timestamp', false)
  AND trip_id IS NOT NULL AND regexp_replace(trip_id, '^\s+|\s+$', '', 'g') <> ''
  AND event_time IS NOT NULL AND distance IS NOT NULL AND fare IS NOT NULL
"""

FARE_LINE_FIT_STATISTICS = _TYPED_HISTORY + """
, rows AS (SELECT distance AS x, fare AS y FROM typed WHERE distance IS NOT NULL AND fare IS NOT NULL),
line AS (SELECT coalesce(regr_slope(y, x), 0) AS b, avg(y) - coalesce(regr_slope(y, x), 0) * avg(x) AS a,
                avg(y) AS my FROM rows)
SELECT count(*) AS n, any_value(my) AS mean_fare,
       sqrt(avg((y - a - b * x) * (y - a - b * x))) AS rmse, avg(abs(y - a - b * x)) AS mae,
       CASE WHEN sum((y - my) * (y - my)) > 0
            THEN 1 - sum((y - a - b * x) * (y - a - b * x)) / sum((y - my) * (y - my)) END AS r2
FROM rows, line
"""

_TREND_PLANE = _TYPED_HISTORY + """
, windows AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS ws, avg(fare) AS y
  FROM timed GROUP BY 1),
slots AS (SELECT hour(ws AT TIME ZONE 'UTC') AS h, minute(ws AT TIME ZONE 'UTC') AS m, y FROM windows),
mom AS (
  SELECT avg(h) AS mh, avg(m) AS mm, avg(y) AS my, var_pop(h) AS hh, var_pop(m) AS vm,
         covar_pop(h, m) AS hm, covar_pop(h, y) AS hy, covar_pop(m, y) AS cy
  FROM slots),
plane AS (
  SELECT (hy * vm - cy * hm) / (hh * vm - hm * hm) AS bh,
         (cy * hh - hy * hm) / (hh * vm - hm * hm) AS bm, my, mh, mm
  FROM mom)
"""

TREND_PLANE_OVER_HISTORY_WINDOWS = _TREND_PLANE + """
SELECT term, coefficient FROM (SELECT my - bh * mh - bm * mm AS a, bh, bm FROM plane)
CROSS JOIN LATERAL (VALUES ('intercept', a), ('hour_of_day', bh), ('minute_of_hour', bm)) v(term, coefficient)
"""

TREND_PLANE_PER_MINUTE_OF_DAY = _TREND_PLANE + """
SELECT CAST(i // 60 AS INTEGER) AS hour_of_day, CAST(i % 60 AS INTEGER) AS minute_of_hour,
       (my - bh * mh - bm * mm) + bh * (i // 60) + bm * (i % 60) AS predicted_avg_fare
FROM plane, range(1440) t(i)
"""

HISTORY_WINDOW_SLOT_COVERAGE = _TYPED_HISTORY + """
, windows AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS ws, avg(fare) AS y, count(*) AS n
  FROM timed GROUP BY 1)
SELECT CAST(hour(ws AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(minute(ws AT TIME ZONE 'UTC') AS INTEGER) AS minute_of_hour,
       count(*) AS windows, sum(n) AS rides, avg(y) AS mean_avg_fare, min(ws) AS first_start, max(ws) AS last_start
FROM windows GROUP BY 1, 2
"""

STORED_FARE_MODEL_TERMS = """
WITH cur AS (
  SELECT * FROM model_store WHERE path = 'models/fare_model'
  ORDER BY saved_at DESC, model_id DESC LIMIT 1)
SELECT term, coefficient, 'loaded' AS source FROM cur
CROSS JOIN LATERAL (VALUES ('intercept', intercept), ('distance_km', coefficients[1])) v(term, coefficient)
"""

MODEL_STORE_PARAMETERS = """
WITH parsed AS (SELECT * FROM model_store
                WHERE CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' ELSE false END)
SELECT model_id, path,
       json_extract_string(metadata, '$.sparkVersion') AS spark_version,
       json_extract_string(metadata, '$.uid') AS uid,
       coalesce(json_extract_string(metadata, '$.paramMap.labelCol'), json_extract_string(metadata, '$.defaultParamMap.labelCol')) AS label_col,
       coalesce(json_extract_string(metadata, '$.paramMap.featuresCol'), json_extract_string(metadata, '$.defaultParamMap.featuresCol')) AS features_col,
       TRY_CAST(coalesce(json_extract_string(metadata, '$.paramMap.regParam'), json_extract_string(metadata, '$.defaultParamMap.regParam')) AS DOUBLE) AS reg_param,
       TRY_CAST(coalesce(json_extract_string(metadata, '$.paramMap.elasticNetParam'), json_extract_string(metadata, '$.defaultParamMap.elasticNetParam')) AS DOUBLE) AS elastic_net_param,
       TRY_CAST(coalesce(json_extract_string(metadata, '$.paramMap.fitIntercept'), json_extract_string(metadata, '$.defaultParamMap.fitIntercept')) AS BOOLEAN) AS fit_intercept,
       coalesce(json_extract_string(metadata, '$.paramMap.solver'), json_extract_string(metadata, '$.defaultParamMap.solver')) AS solver,
       coalesce(json_extract_string(metadata, '$.paramMap.loss'), json_extract_string(metadata, '$.defaultParamMap.loss')) AS loss,
       CAST(len(coefficients) AS INTEGER) AS n_coefficients,
       CAST(json_extract(metadata, '$.timestamp') AS BIGINT) AS saved_ms
FROM parsed
"""

# Feed lines decoded like the Spark reader: a bare NaN number is NaN (DuckDB's
# JSON parser does not accept it, so it is quoted as a marker first), a quoted
# string in a number field is null.  ``decoded`` holds every JSON-object line,
# ``rides`` the accepted ones: a trip id, a valid event time (rules as for the
# history), and a distance and fare that are numbers other than NaN.
_ACCEPTED_FEED = r"""
WITH quoted AS (
  -- A bare NaN value becomes a marker string that only a bare NaN can produce.
  SELECT line_id, batch_id, received_at, value,
         regexp_replace(value, '(:\s*)NaN(\s*[,}])', '\1"\\u0001NaN"\2', 'g') AS doc
  FROM ride_feed),
lines AS (
  SELECT line_id, batch_id, received_at, doc AS value,
         CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END
           AND regexp_matches(value, '\}\s*$') AS is_object
  FROM quoted),
feed_fields AS (
  SELECT line_id, batch_id, received_at,
    CASE WHEN json_type(value, '$.trip_id') = 'VARCHAR' THEN json_extract_string(value, '$.trip_id')
         WHEN json_type(value, '$.trip_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(value, '$.trip_id')::VARCHAR END AS trip_id,
    CASE WHEN json_type(value, '$.driver_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(value, '$.driver_id')::VARCHAR AS INTEGER) END AS driver_id,
    CASE WHEN json_type(value, '$.distance_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(value, '$.distance_km')::DOUBLE
         WHEN json_extract_string(value, '$.distance_km') = chr(1) || 'NaN' THEN 'NaN'::DOUBLE END AS distance_km,
    CASE WHEN json_type(value, '$.fare_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(value, '$.fare_amount')::DOUBLE
         WHEN json_extract_string(value, '$.fare_amount') = chr(1) || 'NaN' THEN 'NaN'::DOUBLE END AS fare_amount,
    CASE WHEN json_type(value, '$.timestamp') = 'VARCHAR' THEN json_extract_string(value, '$.timestamp')
         WHEN json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(value, '$.timestamp')::VARCHAR END AS ts
  FROM lines WHERE is_object),
feed_timed AS (
  SELECT *, regexp_replace(ts, '^\s+|\s+$', '', 'g') AS ts_t FROM feed_fields),
feed_parts AS (
  SELECT *,
    regexp_matches(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AS ok,
    regexp_extract(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) AS g1,
    regexp_extract(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) AS g2,
    regexp_extract(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) AS g3,
    regexp_extract(ts_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) AS g4
  FROM feed_timed),
decoded AS (
  SELECT line_id, batch_id, received_at, trip_id, driver_id, distance_km, fare_amount,
    CASE WHEN ok THEN TRY_CAST(g1 || 'T' || coalesce(nullif(g2, ''), '00:00') || coalesce(nullif(g3, ''), ':00')
             || coalesce(nullif(g4, ''), 'Z') AS TIMESTAMPTZ) END AS event_time
  FROM feed_parts),
rides AS (
  SELECT *, to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS ws,
         hour(event_time AT TIME ZONE 'UTC') AS h
  FROM decoded
  WHERE trip_id IS NOT NULL AND event_time IS NOT NULL
    AND distance_km IS NOT NULL AND NOT isnan(distance_km)
    AND fare_amount IS NOT NULL AND NOT isnan(fare_amount))
"""

FEED_DELAY_PER_HOUR = _ACCEPTED_FEED + """
SELECT CAST(h AS INTEGER) AS hour_of_day, count(*) AS lines,
       avg((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS mean_delay_s,
       max((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 60) AS late_lines
FROM rides GROUP BY 1
"""

FEED_DEMAND_PER_WINDOW = _ACCEPTED_FEED + """
SELECT ws AS window_start, count(*) AS rides, count(DISTINCT trip_id) AS distinct_trips,
       count(DISTINCT driver_id) AS active_drivers, avg(fare_amount) AS avg_fare
FROM rides GROUP BY 1
"""

FEED_DRIVER_WINDOW_MEANS = _ACCEPTED_FEED + """
SELECT driver_id, ws AS window_start, count(*) AS rides, avg(fare_amount) AS avg_fare
FROM rides WHERE driver_id IS NOT NULL GROUP BY 1, 2
"""

FEED_DRIVERS_PER_WINDOW = _ACCEPTED_FEED + """
SELECT ws AS window_start, count(*) AS rides, count(DISTINCT driver_id) AS active_drivers
FROM rides WHERE driver_id IS NOT NULL GROUP BY 1
"""

FEED_DRIVERS_WITH_ONE_PERCENT = _ACCEPTED_FEED + """
, counts AS (SELECT driver_id, count(*) AS est_rides FROM rides WHERE driver_id IS NOT NULL GROUP BY 1)
SELECT driver_id, est_rides FROM counts WHERE est_rides >= 0.01 * (SELECT sum(est_rides) FROM counts)
"""

STORED_FARE_MODELS_ON_FEED = _ACCEPTED_FEED + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY saved_at DESC, model_id DESC) AS rn,
         CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.paramMap.labelCol') END AS label
  FROM model_store),
candidates AS (
  SELECT path, model_id, coefficients[1] AS b, intercept AS a FROM ranked
  WHERE rn = 1 AND is_object AND label = 'fare_amount' AND len(coefficients) = 1 AND intercept IS NOT NULL),
scored AS (
  SELECT path, model_id, count(*) AS rides,
         avg(abs(fare_amount - (a + b * distance_km))) AS mae,
         sqrt(avg((fare_amount - (a + b * distance_km)) * (fare_amount - (a + b * distance_km)))) AS rmse
  FROM candidates, rides GROUP BY path, model_id)
SELECT path, model_id, rides, mae, rmse, CAST(row_number() OVER (ORDER BY mae, path) AS INTEGER) AS rank FROM scored
"""


# History and feed together: the history prefix, then the feed CTEs.
_HISTORY_AND_FEED = _TYPED_HISTORY.rstrip() + ",\n" + _ACCEPTED_FEED.strip()[len("WITH "):]

HOURLY_FARE_HISTORY_AGAINST_FEED = _HISTORY_AND_FEED + """
, hist AS (SELECT hour(local_time) AS h, avg(fare) AS history_avg_fare FROM timed GROUP BY 1),
feed AS (SELECT h, avg(fare_amount) AS feed_avg_fare FROM rides GROUP BY 1)
SELECT CAST(coalesce(hist.h, feed.h) AS INTEGER) AS hour_of_day, history_avg_fare, feed_avg_fare,
       feed_avg_fare - history_avg_fare AS diff
FROM hist FULL OUTER JOIN feed ON hist.h = feed.h
"""

TRIPS_WITH_SEVERAL_VERSIONS = _HISTORY_AND_FEED + r"""
, hist_rides AS (
  SELECT lower(regexp_replace(trip_id, '^\s+|\s+$', '', 'g')) AS k, distance AS d, fare AS f, event_time AS t,
         1 AS h, 0 AS fe
  FROM typed
  WHERE NOT coalesce(trip_id = 'trip_id' AND driver_id = 'driver_id' AND distance_km = 'distance_km'
                     AND fare_amount = 'fare_amount' AND "timestamp" = 'timestamp', false)
    AND trip_id IS NOT NULL AND regexp_replace(trip_id, '^\s+|\s+$', '', 'g') <> ''
    AND event_time IS NOT NULL AND distance IS NOT NULL AND fare IS NOT NULL),
feed_rides AS (
  SELECT lower(regexp_replace(trip_id, '^\s+|\s+$', '', 'g')) AS k, distance_km AS d, fare_amount AS f,
         event_time AS t, 0 AS h, 1 AS fe
  FROM rides),
both_sides AS (SELECT * FROM hist_rides UNION ALL SELECT * FROM feed_rides)
SELECT k AS trip_id, count(DISTINCT (d, f, t)) AS versions, sum(h)::BIGINT AS history_rows,
       sum(fe)::BIGINT AS feed_rows, min(f) AS min_fare, max(f) AS max_fare
FROM both_sides GROUP BY k HAVING count(DISTINCT (d, f, t)) >= 2
"""

FARE_LINE_OVER_HISTORY_AND_FEED = _HISTORY_AND_FEED + """
, both_sides AS (
  SELECT distance AS x, fare AS y FROM typed WHERE distance IS NOT NULL AND fare IS NOT NULL
  UNION ALL SELECT distance_km, fare_amount FROM rides)
SELECT term, coefficient FROM (
  SELECT CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) ELSE 0 END AS b,
         avg(y) - (CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) ELSE 0 END) * avg(x) AS a
  FROM both_sides)
CROSS JOIN LATERAL (VALUES ('intercept', a), ('distance_km', b)) v(term, coefficient)
"""

TREND_PLANE_OVER_HISTORY_AND_FEED_WINDOWS = _HISTORY_AND_FEED + """
, both_sides AS (
  SELECT event_time AS t, fare AS y FROM timed UNION ALL SELECT event_time, fare_amount FROM rides),
windows AS (SELECT to_timestamp(floor(epoch_us(t) / 300000000) * 300) AS ws, avg(y) AS y FROM both_sides GROUP BY 1),
slots AS (SELECT hour(ws AT TIME ZONE 'UTC') AS h, minute(ws AT TIME ZONE 'UTC') AS m, y FROM windows),
mom AS (
  SELECT avg(h) AS mh, avg(m) AS mm, avg(y) AS my, var_pop(h) AS hh, var_pop(m) AS vm,
         covar_pop(h, m) AS hm, covar_pop(h, y) AS hy, covar_pop(m, y) AS cy
  FROM slots),
plane AS (
  SELECT (hy * vm - cy * hm) / (hh * vm - hm * hm) AS bh, (cy * hh - hy * hm) / (hh * vm - hm * hm) AS bm,
         my, mh, mm FROM mom)
SELECT term, coefficient FROM (SELECT my - bh * mh - bm * mm AS a, bh, bm FROM plane)
CROSS JOIN LATERAL (VALUES ('intercept', a), ('hour_of_day', bh), ('minute_of_hour', bm)) v(term, coefficient)
"""

ACCEPTED_FEED_RIDES = _ACCEPTED_FEED + """
SELECT line_id, batch_id, received_at, trip_id, driver_id, distance_km, fare_amount, event_time FROM rides
"""

FIRST_ACCEPTED_LINE_PER_TRIP = _ACCEPTED_FEED + """
SELECT line_id, batch_id, received_at, trip_id, driver_id, distance_km, fare_amount, event_time FROM rides
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY line_id) = 1
"""

LATEST_ACCEPTED_LINE_PER_TRIP_KEY = _ACCEPTED_FEED + r"""
, keyed AS (SELECT *, lower(regexp_replace(trip_id, '^\s+|\s+$', '', 'g')) AS k FROM rides)
SELECT k AS trip_id, line_id, driver_id, distance_km, fare_amount, event_time,
       count(*) OVER (PARTITION BY k) AS deliveries
FROM keyed
QUALIFY row_number() OVER (PARTITION BY k ORDER BY line_id DESC) = 1
"""

FITTED_TREND_PLANE_TERMS = _TREND_PLANE + """
SELECT term, coefficient, 'fitted' AS source FROM (SELECT my - bh * mh - bm * mm AS a, bh, bm FROM plane)
CROSS JOIN LATERAL (VALUES ('intercept', a), ('hour_of_day', bh), ('minute_of_hour', bm)) v(term, coefficient)
"""


# Decoded lines with a usable distance, scored with the current save of
# models/fare_model (complete in these tables, so it is the model in effect).
_SCORED_FEED = _ACCEPTED_FEED + """
, fare_model AS (
  SELECT coefficients[1] AS b, intercept AS a FROM model_store WHERE path = 'models/fare_model'
  ORDER BY saved_at DESC, model_id DESC LIMIT 1),
scored AS (
  SELECT d.*, a + b * distance_km AS predicted_fare, abs(fare_amount - (a + b * distance_km)) AS deviation
  FROM decoded d, fare_model
  WHERE distance_km IS NOT NULL AND NOT isnan(distance_km)),
valid AS (SELECT * FROM scored WHERE deviation IS NOT NULL AND NOT isnan(deviation))
"""

DEVIATION_PER_DRIVER = _SCORED_FEED + """
SELECT driver_id, count(*) AS rides, avg(fare_amount) AS mean_fare, avg(deviation) AS mean_deviation,
       max(deviation) AS max_deviation
FROM valid WHERE driver_id IS NOT NULL GROUP BY 1
"""

DEVIATION_PER_DISTANCE_BAND = _SCORED_FEED + """
SELECT CAST(floor(distance_km) AS BIGINT) AS band, count(*) AS rides, avg(fare_amount) AS mean_fare,
       avg(predicted_fare) AS mean_predicted, avg(deviation) AS mean_deviation
FROM valid GROUP BY 1
"""

DEVIATION_PER_WINDOW = _SCORED_FEED + """
SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start, count(*) AS rides,
       avg(deviation) AS mean_deviation, max(deviation) AS max_deviation
FROM valid WHERE event_time IS NOT NULL GROUP BY 1
"""

LARGEST_FARE_DEVIATIONS = _SCORED_FEED + """
SELECT CAST(row_number() OVER (ORDER BY deviation DESC, line_id) AS INTEGER) AS rank, line_id, trip_id,
       driver_id, distance_km, fare_amount, predicted_fare, deviation
FROM valid ORDER BY deviation DESC, line_id LIMIT 100
"""


FEED_TUMBLING_MEANS = _ACCEPTED_FEED + """
SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start,
       to_timestamp(floor(epoch_us(event_time) / 300000000) * 300 + 300) AS window_end,
       avg(fare_amount) AS avg_fare
FROM decoded WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

_FEED_SLIDING = _ACCEPTED_FEED + """
, sliding AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 60000000) * 60 - 60 * i) AS ws, fare_amount
  FROM decoded, range(5) t(i) WHERE event_time IS NOT NULL),
windows AS (SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, avg(fare_amount) AS avg_fare
            FROM sliding GROUP BY ws)
"""

FEED_SLIDING_MEANS = _FEED_SLIDING + """
SELECT window_start, window_end, avg_fare FROM windows
"""

FEED_LINE_SCORES = _SCORED_FEED + """
SELECT trip_id, driver_id, distance_km, fare_amount, predicted_fare, deviation FROM scored
"""

STORED_MODEL_SCORES = _SCORED_FEED + """
, save AS (SELECT model_id FROM model_store WHERE path = 'models/fare_model'
           ORDER BY saved_at DESC, model_id DESC LIMIT 1)
SELECT line_id, model_id, distance_km, predicted_fare FROM scored, save
"""

FEED_LINE_REJECTS = _ACCEPTED_FEED + """
, reasons AS (
  SELECT q.line_id, q.batch_id, q.value, CASE
    WHEN d.line_id IS NULL THEN 'not_json_object'
    WHEN d.trip_id IS NULL THEN 'no_trip_id'
    WHEN d.event_time IS NULL THEN 'bad_time'
    WHEN d.distance_km IS NULL OR isnan(d.distance_km) THEN 'bad_distance'
    WHEN d.fare_amount IS NULL OR isnan(d.fare_amount) THEN 'bad_fare' END AS reason
  FROM quoted q LEFT JOIN decoded d ON q.line_id = d.line_id)
SELECT line_id, batch_id, value, reason FROM reasons WHERE reason IS NOT NULL
"""

STORED_TREND_MODEL_ON_SLIDING_WINDOWS = _FEED_SLIDING + """
, save AS (
  SELECT model_id, coefficients[1] AS bh, coefficients[2] AS bm, intercept AS a FROM model_store
  WHERE path = 'models/fare_trend_model' ORDER BY saved_at DESC, model_id DESC LIMIT 1)
SELECT window_start, avg_fare, model_id,
       a + bh * hour(window_start AT TIME ZONE 'UTC') + bm * minute(window_start AT TIME ZONE 'UTC') AS predicted_avg_fare
FROM windows, save
"""

# The history's trend plane (the model in effect: the stored trend model is
# incomplete in these tables) applied to the closed sliding windows of the feed.
_TREND_ON_CLOSED_WINDOWS = _HISTORY_AND_FEED + """
, hist_windows AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS ws, avg(fare) AS y FROM timed GROUP BY 1),
slots AS (SELECT hour(ws AT TIME ZONE 'UTC') AS h, minute(ws AT TIME ZONE 'UTC') AS m, y FROM hist_windows),
mom AS (
  SELECT avg(h) AS mh, avg(m) AS mm, avg(y) AS my, var_pop(h) AS hh, var_pop(m) AS vm,
         covar_pop(h, m) AS hm, covar_pop(h, y) AS hy, covar_pop(m, y) AS cy
  FROM slots),
plane AS (
  SELECT (hy * vm - cy * hm) / (hh * vm - hm * hm) AS bh, (cy * hh - hy * hm) / (hh * vm - hm * hm) AS bm,
         my, mh, mm FROM mom),
sliding AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 60000000) * 60 - 60 * i) AS ws, fare_amount
  FROM decoded, range(5) t(i) WHERE event_time IS NOT NULL),
closed AS (
  SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, avg(fare_amount) AS avg_fare
  FROM sliding GROUP BY ws
  HAVING ws + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM decoded) - INTERVAL 1 MINUTE),
trend AS (
  SELECT window_start, window_end, avg_fare,
         (my - bh * mh - bm * mm) + bh * hour(window_start AT TIME ZONE 'UTC')
           + bm * minute(window_start AT TIME ZONE 'UTC') AS predicted_next_avg_fare
  FROM closed, plane)
"""

TREND_ON_CLOSED_FEED_WINDOWS = _TREND_ON_CLOSED_WINDOWS + """
SELECT window_start, window_end, avg_fare, predicted_next_avg_fare FROM trend
"""

TREND_RESIDUALS_PER_HOUR = _TREND_ON_CLOSED_WINDOWS + """
SELECT CAST(hour(window_start AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS windows,
       avg(avg_fare - predicted_next_avg_fare) AS mean_residual,
       avg(abs(avg_fare - predicted_next_avg_fare)) AS mean_abs_residual,
       max(abs(avg_fare - predicted_next_avg_fare)) AS max_abs_residual
FROM trend WHERE avg_fare IS NOT NULL AND NOT isnan(avg_fare) GROUP BY 1
"""

DECODED_FEED_LINES = _ACCEPTED_FEED + """
SELECT l.line_id, l.batch_id, l.received_at, d.trip_id, d.driver_id, d.distance_km, d.fare_amount,
       CASE WHEN l.is_object THEN f.ts END AS "timestamp", l.is_object AS parse_ok
FROM lines l LEFT JOIN decoded d ON l.line_id = d.line_id LEFT JOIN feed_fields f ON l.line_id = f.line_id
"""

FEED_QUALITY_PER_BATCH = _ACCEPTED_FEED + """
, firsts AS (SELECT value, min(line_id) AS first_line FROM ride_feed GROUP BY value),
flags AS (
  SELECT q.line_id, q.batch_id, l.is_object AS parsed, r.line_id IS NOT NULL AS accepted,
         l.is_object AND d.fare_amount IS NULL AS null_fare,
         q.line_id > fv.first_line AS repeated,
         r.line_id IS NOT NULL AND (epoch_us(r.received_at) - epoch_us(r.event_time)) / 1e6 > 60 AS late
  FROM quoted q JOIN lines l ON q.line_id = l.line_id
  LEFT JOIN decoded d ON q.line_id = d.line_id
  LEFT JOIN rides r ON q.line_id = r.line_id
  JOIN firsts fv ON q.value = fv.value)
SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE parsed) AS parsed,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE null_fare) AS null_fare,
       count(*) FILTER (WHERE repeated) AS repeated, count(*) FILTER (WHERE late) AS late
FROM flags GROUP BY batch_id
"""

ZONE_PROFILE_OF_ACCEPTED_RIDES = _ACCEPTED_FEED + """
SELECT json_extract_string(q.value, '$.zone') AS zone, count(*) AS rides, avg(r.fare_amount) AS mean_fare,
       avg(TRY_CAST(json_extract_string(q.value, '$.surge') AS DOUBLE)) AS mean_surge,
       avg(CASE WHEN r.distance_km > 0 THEN r.fare_amount / r.distance_km END) AS fare_per_km
FROM rides r JOIN quoted q ON r.line_id = q.line_id GROUP BY 1
"""

DRIVER_LINES_HISTORY_AGAINST_FEED = _HISTORY_AND_FEED + """
, hist AS (
  SELECT driver AS driver_id, count(*) AS history_rides,
         CASE WHEN var_pop(distance) > 0 THEN covar_pop(fare, distance) / var_pop(distance) ELSE 0 END AS history_slope,
         avg(fare) - (CASE WHEN var_pop(distance) > 0 THEN covar_pop(fare, distance) / var_pop(distance) ELSE 0 END)
           * avg(distance) AS history_intercept
  FROM typed WHERE driver IS NOT NULL AND distance IS NOT NULL AND fare IS NOT NULL GROUP BY 1),
feed AS (
  SELECT driver_id, count(*) AS feed_rides,
         CASE WHEN var_pop(distance_km) > 0 THEN covar_pop(fare_amount, distance_km) / var_pop(distance_km) ELSE 0 END AS feed_slope,
         avg(fare_amount) - (CASE WHEN var_pop(distance_km) > 0 THEN covar_pop(fare_amount, distance_km) / var_pop(distance_km) ELSE 0 END)
           * avg(distance_km) AS feed_intercept
  FROM rides WHERE driver_id IS NOT NULL GROUP BY 1)
SELECT coalesce(hist.driver_id, feed.driver_id) AS driver_id, history_rides, history_slope, history_intercept,
       feed_rides, feed_slope, feed_intercept, feed_slope - history_slope AS slope_change
FROM hist FULL OUTER JOIN feed ON hist.driver_id = feed.driver_id
"""

# The streaming rules, one arrival batch after another: the watermark of a
# batch is the largest event time of the earlier batches minus one minute; a
# line counts in its windows that end after the previous batch's watermark;
# a window is emitted by the first batch (or the closing empty batch) whose
# watermark reaches its end.
_STREAM_RULES = _TREND_ON_CLOSED_WINDOWS + """
, batches AS (
  SELECT q.batch_id, max(d.event_time) AS m
  FROM quoted q LEFT JOIN decoded d ON q.line_id = d.line_id GROUP BY q.batch_id),
steps AS (
  SELECT batch_id, m,
         max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS w
  FROM batches),
marks AS (SELECT batch_id, m, w, lag(w) OVER (ORDER BY batch_id) AS late FROM steps),
closing AS (SELECT max(batch_id) + 1 AS batch_id, max(m) - INTERVAL 1 MINUTE AS w FROM batches),
all_marks AS (SELECT batch_id, w FROM marks UNION ALL SELECT batch_id, w FROM closing),
contrib AS (
  SELECT d.line_id, d.batch_id, d.event_time, d.fare_amount, mk.late,
         to_timestamp(floor(epoch_us(d.event_time) / 60000000) * 60 - 60 * i) AS ws
  FROM decoded d JOIN marks mk ON mk.batch_id = d.batch_id, range(5) t(i)
  WHERE d.event_time IS NOT NULL),
counted AS (SELECT * FROM contrib WHERE late IS NULL OR ws + INTERVAL 5 MINUTE > late),
stream_windows AS (
  SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, avg(fare_amount) AS avg_fare, count(*) AS rides
  FROM counted GROUP BY ws),
emitted AS (
  SELECT s.*, (SELECT min(a.batch_id) FROM all_marks a WHERE a.w >= s.window_end) AS emitted_batch_id
  FROM stream_windows s WHERE s.window_end <= (SELECT w FROM closing))
"""

CLOSED_WINDOWS_OF_THE_STREAM = _STREAM_RULES + """
SELECT window_start, window_end, avg_fare FROM emitted
"""

TREND_OF_THE_STREAM_WINDOWS = _STREAM_RULES + """
SELECT e.window_start, e.window_end, e.avg_fare,
       (my - bh * mh - bm * mm) + bh * hour(e.window_start AT TIME ZONE 'UTC')
         + bm * minute(e.window_start AT TIME ZONE 'UTC') AS predicted_next_avg_fare
FROM emitted e, plane
"""

LINES_LATE_FOR_A_WINDOW = _STREAM_RULES + """
SELECT line_id, batch_id, event_time, CAST(count(*) AS INTEGER) AS dropped_windows, any_value(late) AS watermark
FROM contrib WHERE late IS NOT NULL AND ws + INTERVAL 5 MINUTE <= late GROUP BY line_id, batch_id, event_time
"""

WATERMARK_PER_BATCH = _STREAM_RULES + """
, per_step AS (SELECT emitted_batch_id AS batch_id, count(*) AS n FROM emitted GROUP BY 1),
seq AS (SELECT batch_id, m, w FROM marks UNION ALL SELECT batch_id, NULL, w FROM closing)
SELECT s.batch_id, s.m AS max_event_time, s.w AS watermark, coalesce(p.n, 0) AS windows_emitted
FROM seq s LEFT JOIN per_step p ON s.batch_id = p.batch_id
"""

EMISSION_OF_EACH_WINDOW = _STREAM_RULES + """
, dropped AS (
  SELECT ws, count(*) AS n FROM contrib WHERE late IS NOT NULL AND ws + INTERVAL 5 MINUTE <= late GROUP BY ws)
SELECT e.window_start, e.emitted_batch_id, e.rides AS rides_counted, coalesce(dr.n, 0) AS rides_dropped
FROM emitted e LEFT JOIN dropped dr ON dr.ws = e.window_start
"""

TUMBLING_WINDOWS_OF_THE_STREAM = _STREAM_RULES + """
, tumbling AS (
  SELECT d.fare_amount, mk.late, to_timestamp(floor(epoch_us(d.event_time) / 300000000) * 300) AS ws
  FROM decoded d JOIN marks mk ON mk.batch_id = d.batch_id WHERE d.event_time IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, avg(fare_amount) AS avg_fare,
       CAST(hour(ws AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(minute(ws AT TIME ZONE 'UTC') AS INTEGER) AS minute_of_hour, count(*) AS n_rides
FROM tumbling
WHERE (late IS NULL OR ws + INTERVAL 5 MINUTE > late)
GROUP BY ws HAVING ws + INTERVAL 5 MINUTE <= (SELECT w FROM closing)
"""

DRIVER_WINDOWS_OF_THE_STREAM = _STREAM_RULES + """
, fare_model AS (
  SELECT coefficients[1] AS b, intercept AS a FROM model_store WHERE path = 'models/fare_model'
  ORDER BY saved_at DESC, model_id DESC LIMIT 1),
driver_lines AS (
  SELECT d.driver_id, mk.late, to_timestamp(floor(epoch_us(d.event_time) / 300000000) * 300) AS ws,
         abs(d.fare_amount - (a + b * d.distance_km)) AS deviation
  FROM decoded d JOIN marks mk ON mk.batch_id = d.batch_id, fare_model
  WHERE d.event_time IS NOT NULL AND d.driver_id IS NOT NULL
    AND d.distance_km IS NOT NULL AND NOT isnan(d.distance_km)
    AND d.fare_amount IS NOT NULL AND NOT isnan(d.fare_amount))
SELECT driver_id, ws AS window_start, count(*) AS rides, avg(deviation) AS mean_deviation,
       max(deviation) AS max_deviation
FROM driver_lines
WHERE (late IS NULL OR ws + INTERVAL 5 MINUTE > late)
GROUP BY driver_id, ws HAVING ws + INTERVAL 5 MINUTE <= (SELECT w FROM closing)
"""

STREAM_WINDOWS_CORRECTED_BY_BATCH = _STREAM_RULES + """
SELECT e.window_start, t.window_end, t.avg_fare, t.predicted_next_avg_fare,
       NOT coalesce((e.avg_fare IS NULL AND t.avg_fare IS NULL) OR (isnan(e.avg_fare) AND isnan(t.avg_fare))
                    OR abs(e.avg_fare - t.avg_fare) <= 1e-9 * greatest(abs(e.avg_fare), abs(t.avg_fare), 1), false)
         AS corrected
FROM emitted e JOIN trend t ON t.window_start = e.window_start
"""

FARE_LINE_OF_EARLIER_WEEKS = _TYPED_HISTORY + """
, used AS (
  SELECT distance, fare, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS week_start
  FROM typed WHERE distance IS NOT NULL AND fare IS NOT NULL AND event_time IS NOT NULL),
weeks AS (SELECT DISTINCT week_start FROM used),
lines AS (
  SELECT w.week_start, count(*) AS train_rides,
         CASE WHEN min(distance) < max(distance) THEN regr_slope(fare, distance) ELSE 0 END AS slope,
         avg(fare) - slope * avg(distance) AS intercept
  FROM weeks w JOIN used u ON u.week_start < w.week_start GROUP BY 1)
SELECT week_start, train_rides, count(*) AS test_rides, slope, intercept,
       avg(abs(fare - intercept - slope * distance)) AS mae,
       sqrt(avg((fare - intercept - slope * distance) ** 2)) AS rmse
FROM used JOIN lines USING (week_start) GROUP BY ALL
"""

# The stored fare model is complete in these tables.
REFITTED_AGAINST_STORED_FARE_MODEL = _HISTORY_AND_FEED + """
, models AS (
  SELECT 'stored' AS model, intercept, coefficients[1] AS slope FROM (
    SELECT * FROM model_store WHERE path = 'models/fare_model' ORDER BY saved_at DESC, model_id DESC LIMIT 1)
  UNION ALL
  SELECT 'refitted', regr_intercept(fare, distance), regr_slope(fare, distance)
  FROM typed WHERE distance IS NOT NULL AND fare IS NOT NULL),
errors AS (
  SELECT model, intercept, slope, count(*) AS rides, avg(abs(fare_amount - intercept - slope * distance_km)) AS mae
  FROM models, rides GROUP BY ALL)
SELECT *, coalesce(mae < (SELECT mae FROM errors WHERE model = 'stored'), false)
          OR (model = 'stored' AND mae <= (SELECT mae FROM errors WHERE model = 'refitted')) AS in_effect
FROM errors
"""

FIRST_ALERT_PER_TRIP = _HISTORY_AND_FEED + r"""
, fare_model AS (
  SELECT coefficients[1] AS b, intercept AS a FROM model_store WHERE path = 'models/fare_model'
  ORDER BY saved_at DESC, model_id DESC LIMIT 1),
past AS (
  SELECT abs(fare - (a + b * distance)) AS deviation FROM typed, fare_model
  WHERE distance IS NOT NULL AND fare IS NOT NULL),
ranked AS (SELECT deviation, row_number() OVER (ORDER BY deviation) AS n, count(*) OVER () AS total FROM past),
past_limit AS (SELECT min(deviation) AS threshold FROM ranked WHERE 100 * n >= 99 * total)
SELECT lower(regexp_replace(trip_id, '^\s+|\s+$', '', 'g')) AS trip_id, line_id, driver_id, distance_km, fare_amount,
       a + b * distance_km AS predicted_fare, abs(fare_amount - (a + b * distance_km)) AS deviation, threshold
FROM rides, fare_model, past_limit WHERE abs(fare_amount - (a + b * distance_km)) > threshold
QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(trip_id, '^\s+|\s+$', '', 'g')) ORDER BY line_id) = 1
"""

HISTORY_RIDES_UNDER_THE_SAVE_IN_FORCE = "WITH accepted AS (" + ACCEPTED_HISTORY_RIDES + """),
saves AS (
  SELECT saved_at, model_id, intercept, coefficients[1] AS slope,
         coalesce(json_valid(metadata) AND json_extract_string(CASE WHEN json_valid(metadata) THEN metadata END, '$.paramMap.labelCol') = 'fare_amount'
           AND len(coefficients) = 1 AND intercept IS NOT NULL, false) AS complete
  FROM model_store WHERE path = 'models/fare_model'
  QUALIFY row_number() OVER (PARTITION BY saved_at ORDER BY model_id DESC) = 1)
SELECT trip_id, driver_id, distance_km, fare_amount, event_time, CASE WHEN complete THEN model_id END AS model_id,
       CASE WHEN complete THEN intercept + slope * distance_km END AS predicted_fare,
       CASE WHEN complete THEN abs(fare_amount - (intercept + slope * distance_km)) END AS deviation
FROM accepted ASOF LEFT JOIN saves ON accepted.event_time >= saves.saved_at
"""

ERRORS_AGAINST_THE_LAST_FIVE_MINUTES = _SCORED_FEED + """
, errors AS (
  SELECT r.line_id, r.trip_id, r.driver_id, r.event_time, r.fare_amount, a + b * r.distance_km AS predicted_fare,
         r.fare_amount - (a + b * r.distance_km) AS error, epoch_us(r.event_time) AS t
  FROM rides r, fare_model),
levels AS (
  SELECT *, count(*) OVER recent AS recent_rides, avg(error) OVER recent AS recent_error
  FROM errors WINDOW recent AS (ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING))
SELECT line_id, trip_id, driver_id, event_time, fare_amount, predicted_fare, abs(error) AS deviation, recent_rides,
       recent_error, abs(error - recent_error) AS adjusted_deviation
FROM levels
"""

SHIFTS_WITHOUT_A_BREAK_OF_TWO_HOURS = _ACCEPTED_FEED + """
, marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER driver > INTERVAL 2 HOURS, true) AS begins
  FROM rides WHERE driver_id IS NOT NULL WINDOW driver AS (PARTITION BY driver_id ORDER BY event_time)),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY driver_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS shift FROM marked)
SELECT driver_id, min(event_time) AS first_ride, max(event_time) AS last_ride, count(DISTINCT trip_id) AS rides,
       avg(fare_amount) AS avg_fare
FROM numbered GROUP BY driver_id, shift
"""

STATEMENTS_AFTER_EACH_DAY_OF_DELIVERIES = _ACCEPTED_FEED + r"""
, lines_by_day AS (
  SELECT *, lower(regexp_replace(trip_id, '^\s+|\s+$', '', 'g')) AS trip, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS ride_date
  FROM rides),
days AS (SELECT DISTINCT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS run FROM ride_feed),
state AS (
  SELECT run, trip, driver_id, ride_date, distance_km, fare_amount FROM days JOIN lines_by_day ON day <= run
  QUALIFY row_number() OVER (PARTITION BY run, trip ORDER BY line_id DESC) = 1),
sums AS (
  SELECT run, driver_id, ride_date, count(*) AS trips, sum(distance_km) AS distance_km, sum(fare_amount) AS fare_amount
  FROM state WHERE driver_id IS NOT NULL GROUP BY ALL),
issued AS (
  SELECT driver_id, ride_date, min(run) AS issued_on, arg_min(fare_amount, run) AS issued_fare FROM sums GROUP BY ALL)
SELECT i.*, coalesce(s.trips, 0) AS trips, coalesce(s.distance_km, 0) AS distance_km, coalesce(s.fare_amount, 0) AS fare_amount
FROM issued i LEFT JOIN sums s
  ON s.driver_id = i.driver_id AND s.ride_date = i.ride_date AND s.run = (SELECT max(run) FROM days)
"""

TUMBLING_MEANS_SETTLED_FOR_13_HOURS = "SELECT * FROM (" + FEED_TUMBLING_MEANS + ") WHERE window_end <= (" + _ACCEPTED_FEED + """
SELECT max(event_time) - INTERVAL 13 HOURS FROM decoded)
"""
