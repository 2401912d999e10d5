-- Candle documents whose id is not yet a raw candle row.
SELECT d.*
FROM kline_docs AS d
WHERE d._id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_klines AS r WHERE r.id = d._id)
