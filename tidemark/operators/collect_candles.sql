-- New candle documents from the stored poll payloads: the new candles of
-- dedup_candles, each with the SHA-256 of its key as document id.
WITH new_candles AS (
    WITH parsed AS (
        WITH payloads AS (
            SELECT DISTINCT payload_id, fetched_at, symbol, interval, body FROM kline_payloads
        ),
        arrays AS (
            SELECT payload_id, fetched_at, symbol, interval, CAST(json_extract(body, '$[*]') AS JSON[]) AS items
            FROM payloads
            WHERE json_valid(body) AND json_type(body) = 'ARRAY'
        ),
        cells AS (
            SELECT payload_id, fetched_at, symbol, interval, items, unnest(range(len(items))) AS position
            FROM arrays
        ),
        entries AS (
            SELECT payload_id, fetched_at, symbol, interval, position, items[position + 1] AS r
            FROM cells
        ),
        typed AS (
            SELECT payload_id, fetched_at, symbol, interval, position,
                   coalesce(json_type(r) = 'ARRAY', false) AS is_array,
                   CASE WHEN json_type(r) = 'ARRAY' THEN json_array_length(r) END AS n,
                   TRY_CAST(json_extract_string(r, '$[0]') AS DECIMAL(38, 10)) AS open_ms,
                   TRY_CAST(json_extract_string(r, '$[6]') AS DECIMAL(38, 10)) AS close_ms,
                   TRY_CAST(json_extract_string(r, '$[8]') AS DECIMAL(38, 10)) AS trades,
                   TRY_CAST(json_extract_string(r, '$[1]') AS DECIMAL(20, 8)) AS open,
                   TRY_CAST(json_extract_string(r, '$[2]') AS DECIMAL(20, 8)) AS high,
                   TRY_CAST(json_extract_string(r, '$[3]') AS DECIMAL(20, 8)) AS low,
                   TRY_CAST(json_extract_string(r, '$[4]') AS DECIMAL(20, 8)) AS close,
                   TRY_CAST(json_extract_string(r, '$[5]') AS DECIMAL(20, 8)) AS volume,
                   TRY_CAST(json_extract_string(r, '$[7]') AS DECIMAL(20, 8)) AS quote_asset_volume,
                   TRY_CAST(json_extract_string(r, '$[9]') AS DECIMAL(20, 8)) AS taker_buy_base_asset_volume,
                   TRY_CAST(json_extract_string(r, '$[10]') AS DECIMAL(20, 8)) AS taker_buy_quote_asset_volume
            FROM entries
        ),
        checked AS (
            SELECT *,
                   is_array AND n >= 11
                   AND open_ms IS NOT NULL AND open_ms = floor(open_ms) AND abs(open_ms) < 9.2e18
                   AND close_ms IS NOT NULL AND close_ms = floor(close_ms) AND abs(close_ms) < 9.2e18
                   AND trades IS NOT NULL AND trades = floor(trades) AND trades BETWEEN -2147483648 AND 2147483647
                   AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                   AND volume IS NOT NULL AND quote_asset_volume IS NOT NULL
                   AND taker_buy_base_asset_volume IS NOT NULL AND taker_buy_quote_asset_volume IS NOT NULL AS ok
            FROM typed
        ),
        accepted AS (
            SELECT payload_id FROM checked GROUP BY payload_id HAVING bool_and(ok)
        )
        SELECT c.payload_id, CAST(c.position AS INTEGER) AS position, upper(c.symbol) AS symbol, c.interval,
               epoch_ms(CAST(c.open_ms AS BIGINT)) AS open_time,
               epoch_ms(CAST(c.close_ms AS BIGINT)) AS close_time,
               c.open, c.high, c.low, c.close, c.volume, c.quote_asset_volume,
               CAST(c.trades AS INTEGER) AS number_of_trades,
               c.taker_buy_base_asset_volume, c.taker_buy_quote_asset_volume,
               c.fetched_at AS created_at
        FROM checked AS c JOIN accepted USING (payload_id)
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY symbol, interval, open_time
                                     ORDER BY created_at, payload_id, position) AS k
        FROM parsed
    )
    SELECT payload_id, position, symbol, interval, open_time, close_time, open, high, low, close, volume,
           quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume,
           created_at
    FROM ranked AS r
    WHERE k = 1
      AND NOT EXISTS (SELECT 1 FROM kline_docs AS d
                      WHERE d.symbol = r.symbol AND d.interval = r.interval AND d.open_time = r.open_time)
)
SELECT 'new-' || sha256(symbol || chr(1) || interval || chr(1) || CAST(open_time AS VARCHAR)) AS _id,
       symbol, interval, open_time, close_time, open, high, low, close, volume, quote_asset_volume,
       number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, created_at
FROM new_candles
