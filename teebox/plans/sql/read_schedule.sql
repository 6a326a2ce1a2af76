-- Tournament calendar: tour name for the season and the prize fund as a number.
WITH names AS (
    SELECT tour_id, season, max(tour_name) AS tour_name FROM tours GROUP BY tour_id, season
)
SELECT t.tournament_id, t.name, t.tour_id, n.tour_name, t.season, t.start_date, t.end_date, t.timezone,
       CASE WHEN regexp_full_match(replace(trim(t.prize_fund), ',', ''), '[0-9]+')
            THEN TRY_CAST(replace(trim(t.prize_fund), ',', '') AS BIGINT) END AS prize_fund_amount,
       t.fund_currency
FROM tournaments t LEFT JOIN names n ON n.tour_id = t.tour_id AND n.season = t.season
