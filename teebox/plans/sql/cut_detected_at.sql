-- First usable payload per tournament with a player whose status is exactly 'cut'.
WITH usable AS (
    SELECT DISTINCT snapshot_id, tournament_id, fetched_at, body FROM feed_snapshots
    WHERE json_valid(body) AND json_type(body, '$.results.leaderboard') = 'ARRAY'
), flagged AS (
    SELECT tournament_id, snapshot_id, fetched_at,
           list_contains(CAST(json_extract_string(body, '$.results.leaderboard[*].status') AS VARCHAR[]), 'cut') AS has_cut
    FROM usable
)
SELECT tournament_id, min(snapshot_id) FILTER (WHERE has_cut) AS first_cut_snapshot,
       arg_min(fetched_at, snapshot_id) FILTER (WHERE has_cut) AS first_cut_at
FROM flagged GROUP BY tournament_id
