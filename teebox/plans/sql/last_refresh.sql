-- Latest usable feed payload per tournament; null when never refreshed.
WITH usable AS (
    SELECT tournament_id, fetched_at FROM feed_snapshots
    WHERE json_valid(body) AND json_type(body, '$.results.leaderboard') = 'ARRAY'
)
SELECT t.tournament_id, max(u.fetched_at) AS last_refreshed_at
FROM tournaments t LEFT JOIN usable u USING (tournament_id)
GROUP BY t.tournament_id
