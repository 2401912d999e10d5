-- Candle keys (symbol, interval, open_time) stored more than once, with the first
-- and last stored close and volume (by created_at, then _id), whether the first
-- copy was stored before the candle closed, and whether the close changed.
SELECT symbol, interval, open_time,
       CAST(count(*) AS BIGINT) AS documents,
       min(created_at) AS first_stored_at,
       max(created_at) AS last_stored_at,
       arg_min(close, {'c': created_at, 'i': _id}) AS first_close,
       arg_max(close, {'c': created_at, 'i': _id}) AS last_close,
       arg_min(volume, {'c': created_at, 'i': _id}) AS first_volume,
       arg_max(volume, {'c': created_at, 'i': _id}) AS last_volume,
       arg_min(created_at < close_time, {'c': created_at, 'i': _id}) AS first_stored_open,
       arg_min(close, {'c': created_at, 'i': _id}) IS DISTINCT FROM arg_max(close, {'c': created_at, 'i': _id})
           AS close_changed
FROM kline_docs
WHERE symbol IS NOT NULL AND interval IS NOT NULL AND open_time IS NOT NULL
GROUP BY symbol, interval, open_time
HAVING count(*) > 1
