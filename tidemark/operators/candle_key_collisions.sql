-- (interval, open_time) pairs held by more than one symbol in the candle
-- collection, with the symbol a key without symbol keeps (first by created_at, _id).
SELECT interval, open_time,
       CAST(count(DISTINCT symbol) AS BIGINT) AS symbols,
       CAST(count(*) AS BIGINT) AS documents,
       arg_min(symbol, {'c': created_at, 'i': _id}) AS kept_symbol,
       CAST(count(*) - 1 AS BIGINT) AS dropped_documents
FROM kline_docs
GROUP BY interval, open_time
HAVING count(DISTINCT symbol) > 1
