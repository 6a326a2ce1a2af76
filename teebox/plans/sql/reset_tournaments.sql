-- Submissions left after emptying every tournament of a season before 2020, repeats included.
SELECT s.* FROM submissions s
WHERE s.tournament_id NOT IN (SELECT tournament_id FROM tournaments WHERE season < 2020)
