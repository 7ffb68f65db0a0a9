-- The clean per-epoch learning curve of each run.
WITH h AS (
  SELECT run_id, epoch, arg_max(loss, logged_at) AS loss, arg_max(val_loss, logged_at) AS val_loss,
         arg_max(mae, logged_at) AS mae, arg_max(val_mae, logged_at) AS val_mae, max(logged_at) AS logged_at,
         count(*) AS n_logged
  FROM (SELECT DISTINCT run_id, epoch, loss, val_loss, mae, val_mae, logged_at FROM epoch_history)
  GROUP BY run_id, epoch)
SELECT * FROM h
