-- The page site's pick check: blanks dropped, repeats rejected, six picks required.
WITH subs AS (
    SELECT DISTINCT ON (submission_id) submission_id, tournament_id,
           list_filter([golfer1, golfer2, golfer3, golfer4, golfer5, golfer6], lambda x: x IS NOT NULL AND x <> '') AS kept
    FROM submissions
)
SELECT submission_id, tournament_id, kept,
       CASE WHEN len(list_distinct(kept)) < len(kept) THEN 'duplicate_pick'
            WHEN len(kept) < 6 THEN 'wrong_count' END AS reason
FROM subs
