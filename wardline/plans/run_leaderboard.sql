-- The three runs with the lowest test MAE and their best epochs.
WITH p AS (SELECT DISTINCT * FROM predictions), h AS (
  SELECT run_id, epoch, arg_max(loss, logged_at) AS loss, arg_max(val_loss, logged_at) AS val_loss,
         arg_max(mae, logged_at) AS mae, arg_max(val_mae, logged_at) AS val_mae, max(logged_at) AS logged_at,
         count(*) AS n_logged
  FROM (SELECT DISTINCT run_id, epoch, loss, val_loss, mae, val_mae, logged_at FROM epoch_history)
  GROUP BY run_id, epoch),
r AS (
  SELECT *, row_number() OVER w AS rn,
         min(val_loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM h WINDOW w AS (PARTITION BY run_id ORDER BY epoch)),
i AS (SELECT *, val_loss IS NOT NULL AND (best_before IS NULL OR val_loss < best_before) AS improves FROM r),
s AS (SELECT *, rn - coalesce(max(CASE WHEN improves THEN rn END) OVER (PARTITION BY run_id ORDER BY epoch ROWS UNBOUNDED PRECEDING), 0) AS streak FROM i),
stops AS (SELECT run_id, min(epoch) FILTER (WHERE streak >= 10) AS early, max(epoch) AS last FROM s GROUP BY run_id),
best AS (
  SELECT s.run_id, arg_min(s.epoch, (s.val_loss, s.epoch)) AS best_epoch, min(s.val_loss) AS best_val_loss,
         any_value(coalesce(st.early, st.last)) AS stop_epoch, any_value(st.early IS NOT NULL) AS stopped_early
  FROM s JOIN stops st USING (run_id) WHERE s.epoch <= coalesce(st.early, st.last) GROUP BY s.run_id),
e AS (SELECT run_id, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
       avg(abs(predicted_hours - actual_hours)) FILTER (WHERE split = 'train') AS train_mae,
       avg(abs(predicted_hours - actual_hours)) FILTER (WHERE split = 'test') AS test_mae
FROM p WHERE predicted_hours IS NOT NULL GROUP BY run_id)
SELECT CAST(row_number() OVER (ORDER BY e.test_mae, e.run_id) AS INTEGER) AS rank, e.run_id, e.test_mae,
       CAST(b.best_epoch AS INTEGER) AS best_epoch, b.best_val_loss
FROM e LEFT JOIN best b USING (run_id) WHERE e.test_mae IS NOT NULL
ORDER BY e.test_mae, e.run_id LIMIT 3
