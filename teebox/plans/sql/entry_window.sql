-- Each distinct submission's margin before its tournament's go-live.
WITH subs AS (SELECT DISTINCT submission_id, tournament_id, submitted_at FROM submissions)
SELECT s.submission_id, s.tournament_id, s.submitted_at, t.go_live, s.submitted_at < t.go_live AS on_time,
       CAST(floor((epoch_us(t.go_live) - epoch_us(s.submitted_at)) / 1000000.0) AS BIGINT) AS seconds_before
FROM subs s JOIN tournaments t USING (tournament_id)
