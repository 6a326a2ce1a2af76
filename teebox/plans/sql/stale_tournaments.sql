-- Tournaments due a refresh at 2024-04-05 12:00:00 UTC with a 60 second gap.
WITH usable AS (
    SELECT tournament_id, fetched_at FROM feed_snapshots
    WHERE json_valid(body) AND json_type(body, '$.results.leaderboard') = 'ARRAY'
      AND fetched_at <= TIMESTAMPTZ '2024-04-05 12:00:00+00'
), last AS (
    SELECT t.tournament_id, max(u.fetched_at) AS last_refreshed_at
    FROM tournaments t LEFT JOIN usable u USING (tournament_id) GROUP BY t.tournament_id
)
SELECT tournament_id, last_refreshed_at,
       last_refreshed_at IS NULL
       OR epoch_us(TIMESTAMPTZ '2024-04-05 12:00:00+00') - epoch_us(last_refreshed_at) > 60000000 AS due
FROM last
