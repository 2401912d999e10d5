-- Stored candle documents of symbol KORAUSDT and interval 1m over the whole span.
SELECT * FROM kline_docs WHERE symbol = 'KORAUSDT' AND interval = '1m'
