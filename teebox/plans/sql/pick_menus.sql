-- The two pick menus of each pool from its current field file.
WITH files AS (
    SELECT DISTINCT ON (tournament_id) tournament_id, body FROM field_files
    ORDER BY tournament_id, landed_at DESC, file_id DESC
), lines AS (
    SELECT tournament_id, list_filter(regexp_split_to_array(body, '\r?\n')[2:], lambda x: x <> '') AS data FROM files
), rows AS (
    SELECT tournament_id, unnest(data) AS line, generate_subscripts(data, 1) AS line_no FROM lines
), field AS (
    SELECT tournament_id, line_no,
           CASE WHEN contains(line, ',') THEN regexp_extract(line, '^(.*),[^,]*$', 1) ELSE line END AS player,
           CASE WHEN contains(line, ',') AND regexp_full_match(trim(regexp_extract(line, ',([^,]*)$', 1)), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(regexp_extract(line, ',([^,]*)$', 1)) AS INTEGER) END AS rank
    FROM rows
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY tournament_id ORDER BY rank ASC NULLS LAST, line_no) AS ord FROM field
), tiered AS (
    SELECT *, CASE WHEN ord <= 20 THEN 1 ELSE 2 END AS tier FROM ordered
)
SELECT tournament_id, CAST(tier AS INTEGER) AS tier,
       CAST(row_number() OVER (PARTITION BY tournament_id, tier
            ORDER BY CASE WHEN tier = 1 THEN ord END, CASE WHEN tier = 2 THEN player COLLATE "C" END, line_no) AS INTEGER) AS menu_ord,
       player, rank
FROM tiered
