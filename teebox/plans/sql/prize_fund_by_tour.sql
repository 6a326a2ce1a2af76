-- Declared prize money per tour, season and currency.
WITH names AS (
    SELECT tour_id, season, max(tour_name) AS tour_name FROM tours GROUP BY tour_id, season
), schedule AS (
    SELECT t.tour_id, t.season, t.fund_currency, n.tour_name,
           CASE WHEN regexp_full_match(replace(trim(t.prize_fund), ',', ''), '[0-9]+')
                THEN TRY_CAST(replace(trim(t.prize_fund), ',', '') AS BIGINT) END AS amount
    FROM tournaments t LEFT JOIN names n ON n.tour_id = t.tour_id AND n.season = t.season
)
SELECT tour_id, season, fund_currency, max(tour_name) AS tour_name, count(*) AS tournaments,
       CAST(sum(amount) AS BIGINT) AS total_fund, count(*) FILTER (WHERE amount IS NULL) AS unknown
FROM schedule GROUP BY tour_id, season, fund_currency
