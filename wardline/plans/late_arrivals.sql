-- Per storage date: late chart rows, and the steps whose cells differ without them.
WITH r AS (
  SELECT DISTINCT *, CAST(storetime AS DATE) AS d, coalesce(storetime > charttime + INTERVAL 24 HOURS, false) AS late
  FROM chartevents WHERE storetime IS NOT NULL),
u AS (SELECT *, CASE WHEN regexp_full_match(replace(replace(value, '%', ''), ',', ''), '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*') AND isfinite(TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE)) THEN TRY_CAST(trim(replace(replace(value, '%', ''), ',', ''), E' \t') AS DOUBLE) END AS v FROM r
  WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND charttime IS NOT NULL AND itemid IS NOT NULL),
touched AS (SELECT DISTINCT d AS on_date, subject_id, hadm_id, charttime, itemid FROM u WHERE late AND v IS NOT NULL),
cells AS (
  SELECT t.on_date, t.subject_id, t.hadm_id, t.charttime, t.itemid, arg_min(u.v, u.row_id) AS with_late,
         arg_min(u.v, u.row_id) FILTER (WHERE NOT (u.late AND u.d = t.on_date)) AS without_late
  FROM touched t JOIN u ON u.subject_id = t.subject_id AND u.hadm_id = t.hadm_id AND u.charttime = t.charttime
    AND u.itemid = t.itemid AND u.d <= t.on_date AND u.v IS NOT NULL
  GROUP BY ALL),
steps AS (
  SELECT on_date AS d, count(DISTINCT (subject_id, hadm_id, charttime)) AS n
  FROM cells WHERE with_late IS DISTINCT FROM without_late GROUP BY on_date)
SELECT r.d AS store_date, count(*) FILTER (WHERE late) AS n_late, coalesce(any_value(steps.n), 0) AS n_steps_changed
FROM r LEFT JOIN steps ON steps.d = r.d GROUP BY r.d
