-- The 10 best documents for each benchmark item by the terms they share, stated over the tables documents and benchmark.
WITH texts AS (
  SELECT 'doc' AS side, doc_id AS id, text FROM documents
  UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
  SELECT side, id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM texts
), counts AS (
  SELECT side, id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (
  SELECT id, sum(tf)::BIGINT AS n FROM counts WHERE side = 'doc' GROUP BY id
), corpus AS (
  SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths
), weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, corpus WHERE side = 'doc' GROUP BY term, docs
), scores AS (
  SELECT i.id AS item_id, d.id AS doc_id,
         sum(i.tf * w * ((1000000000 * d.tf) // (1000 * d.tf + 8 * (25 + (75 * n * docs) // terms))))::BIGINT AS score
  FROM counts i JOIN counts d ON i.term = d.term AND i.side = 'item' AND d.side = 'doc'
       JOIN weights ON weights.term = i.term JOIN lengths ON lengths.id = d.id, corpus
  GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
