-- Shared common table expressions of the DuckDB statements.
-- Inputs: the landed tables race_payloads, team_names, sponsor_links, price_bars.
WITH
payloads AS (
    SELECT *, lower(trim(endpoint)) AS ep FROM race_payloads
),
payload_checks AS (
    SELECT *,
        CASE
            WHEN status IS NULL OR status <> 200 OR body IS NULL THEN 'failed_call'
            WHEN NOT json_valid(body) THEN 'bad_json'
            WHEN ep = 'constructors'
                 AND coalesce(json_type(body, '$.MRData.ConstructorTable.Constructors'), '') <> 'ARRAY' THEN 'bad_shape'
            WHEN ep IN ('races', 'results')
                 AND coalesce(json_type(body, '$.MRData.RaceTable.Races'), '') <> 'ARRAY' THEN 'bad_shape'
            WHEN ep NOT IN ('races', 'results', 'constructors') THEN 'bad_endpoint'
        END AS reason
    FROM payloads
),
chosen AS (
    SELECT response_id, series, ep AS endpoint, season, round, fetched_at, body
    FROM payload_checks
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY series, ep, season, round ORDER BY fetched_at DESC, response_id DESC) = 1
),
race_elements AS (
    SELECT series, endpoint, round AS resp_round,
           unnest(CAST(json_extract(body, '$.MRData.RaceTable.Races') AS JSON[])) AS el
    FROM chosen
    WHERE endpoint IN ('races', 'results')
),
calendar AS (
    SELECT * FROM (
        SELECT series,
               TRY_CAST(trim(el ->> 'season') AS INTEGER) AS season,
               TRY_CAST(trim(el ->> 'round') AS INTEGER) AS round,
               el ->> 'raceName' AS race_name,
               TRY_CAST(trim(el ->> 'date') AS DATE) AS race_date
        FROM race_elements
        WHERE endpoint = 'races')
    WHERE season IS NOT NULL AND round IS NOT NULL AND race_date IS NOT NULL
),
team_list AS (
    SELECT series, season,
           unnest(CAST(json_extract(body, '$.MRData.ConstructorTable.Constructors') AS JSON[])) AS el
    FROM chosen
    WHERE endpoint = 'constructors'
),
raw_results AS (
    SELECT series, season, round, race_name, date,
           r -> 'Driver' ->> 'driverId' AS driver,
           r -> 'Constructor' ->> 'constructorId' AS constructor,
           r ->> 'position' AS position
    FROM (
        SELECT series,
               el ->> 'season' AS season, el ->> 'round' AS round,
               el ->> 'raceName' AS race_name, el ->> 'date' AS date,
               unnest(CAST(el -> 'Results' AS JSON[])) AS r
        FROM race_elements
        WHERE endpoint = 'results' AND resp_round IS NOT NULL)
),
typed_results AS (
    SELECT series,
           TRY_CAST(trim(season) AS INTEGER) AS season,
           TRY_CAST(trim(round) AS INTEGER) AS round,
           race_name,
           TRY_CAST(trim(date) AS DATE) AS race_date,
           driver, constructor,
           TRY_CAST(trim(position) AS INTEGER) AS position
    FROM raw_results
),
staged_results AS (
    SELECT * FROM typed_results
    WHERE season IS NOT NULL AND round IS NOT NULL AND race_date IS NOT NULL AND position IS NOT NULL
),
best AS (
    SELECT series, season, round, constructor,
           max(race_name) AS race_name, max(race_date) AS race_date, min(position) AS best_position
    FROM staged_results
    GROUP BY series, season, round, constructor
),
pairs AS (
    SELECT DISTINCT series, season, round, race_date, constructor
    FROM typed_results
    WHERE season IS NOT NULL AND round IS NOT NULL AND race_date IS NOT NULL
),
sponsors AS (
    SELECT DISTINCT t.constructor_id AS constructor, t.constructor_name, s.quote_ticker AS ticker
    FROM team_names t JOIN sponsor_links s ON s.constructor = t.constructor_name
),
requests AS (
    SELECT DISTINCT p.series, p.season, p.round, p.race_date, p.constructor, s.ticker
    FROM pairs p JOIN sponsors s ON s.constructor = p.constructor
),
currencies AS (
    SELECT quote_ticker AS ticker, min(currency) AS currency FROM sponsor_links GROUP BY quote_ticker
),
bars AS (
    SELECT ticker, ts, tz,
           CAST(timezone(tz, ts) AS DATE) AS trading_date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           fetched_at
    FROM price_bars
),
deduped AS (
    SELECT ticker, trading_date, open, high, low, close, volume, fetched_at
    FROM bars
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trading_date
        ORDER BY fetched_at DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
-- The window of a race date: the 5th weekday before it to the 6th weekday after it, end exclusive,
-- found by listing the weekdays of the two weeks on either side.
windows AS (
    SELECT race_date,
           CAST(list_filter(
               generate_series(CAST(race_date - 14 AS TIMESTAMP), CAST(race_date - 1 AS TIMESTAMP), INTERVAL 1 DAY),
               lambda x: isodow(x) <= 5)[-5] AS DATE) AS start_date,
           CAST(list_filter(
               generate_series(CAST(race_date + 1 AS TIMESTAMP), CAST(race_date + 14 AS TIMESTAMP), INTERVAL 1 DAY),
               lambda x: isodow(x) <= 5)[6] AS DATE) AS end_date
    FROM (SELECT race_date FROM calendar UNION SELECT race_date FROM pairs)
),
window_rows AS (
    SELECT q.series, q.season, q.round, q.constructor, q.race_date, q.ticker,
           b.trading_date, b.open, b.high, b.low, b.close, b.volume
    FROM requests q
    JOIN windows w ON w.race_date = q.race_date
    JOIN deduped b ON b.ticker = q.ticker AND b.trading_date >= w.start_date AND b.trading_date < w.end_date
),
before_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series, season, round, constructor, ticker ORDER BY trading_date DESC) AS rn
    FROM window_rows WHERE trading_date < race_date
),
after_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY series, season, round, constructor, ticker ORDER BY trading_date ASC) AS rn
    FROM window_rows WHERE trading_date > race_date
),
changes AS (
    SELECT bf.series, bf.season, bf.round, bf.constructor, bf.ticker,
           bf.close AS before_close, af.close AS after_close,
           CASE WHEN bf.close = 0 OR bf.close IS NULL OR af.close IS NULL THEN NULL
                ELSE (af.close - bf.close) / bf.close * 100 END AS price_change_pct
    FROM before_ranked bf
    JOIN after_ranked af
      ON af.series = bf.series AND af.season = bf.season AND af.round = bf.round
     AND af.constructor = bf.constructor AND af.ticker = bf.ticker
    WHERE bf.rn = 1 AND af.rn = 1
),
mart AS (
    SELECT b.series, b.season, b.constructor, b.round, b.race_name, b.race_date, b.best_position,
           c.ticker, c.before_close, c.after_close, c.price_change_pct
    FROM best b
    JOIN changes c
      ON c.series = b.series AND c.season = b.season AND c.round = b.round AND c.constructor = b.constructor
),
raw_ticker AS (
    SELECT w.ticker, w.constructor, strftime(w.race_date, '%Y-%m-%d') AS race_date, w.trading_date AS date,
           c.currency, w.open, w.close, w.high, w.low, w.volume
    FROM window_rows w LEFT JOIN currencies c ON c.ticker = w.ticker
),
staged_ticker AS (
    SELECT ticker, constructor, CAST(race_date AS DATE) AS race_date, date AS ticker_date, currency,
           open AS ticker_open, close AS ticker_close, high, low, volume
    FROM raw_ticker
)
