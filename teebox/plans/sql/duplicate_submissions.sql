-- Submission ids landed more than once and whether every copy is identical (nulls equal).
SELECT submission_id, min(tournament_id) AS tournament_id, count(*) AS copies,
       count(DISTINCT (submission_id, tournament_id, submitted_at, name, email, golfer1, golfer2, golfer3,
                       golfer4, golfer5, golfer6, birdies)) = 1 AS identical
FROM submissions GROUP BY submission_id HAVING count(*) > 1
