-- The globally filled matrix scaled to the unit range.
WITH cohort AS (
  SELECT subject_id, hadm_id, hospital_expire_flag FROM admissions
  WHERE hadm_id IN (SELECT hadm_id FROM chartevents WHERE hadm_id IS NOT NULL)),
ends AS (
  SELECT hadm_id, arg_min_null(dischtime, row_id) AS dischtime
  FROM admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
raw AS (
  SELECT 0 AS src, row_id, subject_id, hadm_id, charttime, itemid, value FROM chartevents
  UNION ALL
  SELECT 1 AS src, row_id, subject_id, hadm_id, charttime, itemid, value FROM labevents),
events AS (
  SELECT r.src, r.row_id, r.subject_id, r.hadm_id, r.charttime, r.itemid, r.value, c.hospital_expire_flag
  FROM raw r JOIN cohort c ON r.subject_id = c.subject_id AND r.hadm_id = c.hadm_id),
usable AS (
  SELECT *, CASE WHEN regexp_full_match(replace(replace(value, '%', ''), ',', ''), '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AND isfinite(TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE)) THEN TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE) END AS v0 FROM events
  WHERE CASE WHEN regexp_full_match(replace(replace(value, '%', ''), ',', ''), '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AND isfinite(TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE)) THEN TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE) END IS NOT NULL AND charttime IS NOT NULL AND itemid IS NOT NULL
    AND hospital_expire_flag IS NOT NULL),
cells AS (
  SELECT subject_id, hadm_id, charttime, hospital_expire_flag, itemid,
         first(v0 ORDER BY src, row_id) AS v, first(src ORDER BY src, row_id) AS src,
         first(row_id ORDER BY src, row_id) AS row_id
  FROM usable GROUP BY subject_id, hadm_id, charttime, hospital_expire_flag, itemid),
items AS (SELECT itemid, min(v) AS lo, max(v) AS hi FROM cells GROUP BY itemid),
stepkeys AS (SELECT DISTINCT subject_id, hadm_id, charttime, hospital_expire_flag FROM cells),
grid AS (
  SELECT s.*, i.itemid, i.lo, i.hi, c.v
  FROM stepkeys s CROSS JOIN items i
  LEFT JOIN cells c USING (subject_id, hadm_id, charttime, hospital_expire_flag, itemid)),
filled AS (
  SELECT *, last_value(v IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING) AS ff,
         coalesce(last_value(v IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
                  first_value(v IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS f
  FROM grid
  WINDOW w AS (PARTITION BY itemid ORDER BY subject_id, hadm_id, charttime, hospital_expire_flag)),
steps AS (
  SELECT subject_id, hadm_id, charttime, hospital_expire_flag,
         list(v ORDER BY itemid) AS vals, list(ff ORDER BY itemid) AS ffvals,
         list(f ORDER BY itemid) AS fvals,
         list(CASE WHEN hi = lo THEN 0 ELSE (f - lo) / (hi - lo) END ORDER BY itemid) AS x
  FROM filled GROUP BY subject_id, hadm_id, charttime, hospital_expire_flag),
numbered AS (
  SELECT s.*, CAST(row_number() OVER w - 1 AS INTEGER) AS step,
         CAST(count(*) OVER (PARTITION BY subject_id, hadm_id) AS INTEGER) AS n_steps,
         (epoch_us(e.dischtime) - epoch_us(s.charttime)) / 3600e6 AS hours_left
  FROM steps s LEFT JOIN ends e USING (hadm_id)
  WINDOW w AS (PARTITION BY subject_id, hadm_id ORDER BY charttime, hospital_expire_flag)),
allwindows AS (
  SELECT subject_id, hadm_id, CAST(step - 10 AS INTEGER) AS pos,
         list(x) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS xs,
         charttime AS label_time, hours_left AS y_hours, step
  FROM numbered
  WINDOW w AS (PARTITION BY subject_id, hadm_id ORDER BY step)
  QUALIFY step >= 10),
labelled AS (SELECT * FROM allwindows WHERE y_hours IS NOT NULL),
ystats AS (SELECT avg(y_hours) AS mean, coalesce(nullif(stddev_pop(y_hours), 0), 1) AS sd FROM labelled),
windows AS (
  SELECT subject_id, hadm_id, pos, xs, y_hours, (y_hours - mean) / sd AS y_z, sd, mean
  FROM labelled, ystats),
splits AS (
  SELECT *, CASE WHEN md5('42:' || subject_id || ':' || hadm_id || ':' || pos) < '33333333'
                 THEN 'test' ELSE 'train' END AS split
  FROM windows)
SELECT subject_id, hadm_id, charttime, hospital_expire_flag, x FROM steps
