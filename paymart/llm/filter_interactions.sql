-- filter_interactions: what five text filters remove in each of their 120 orders, by source.
WITH words AS (
    SELECT doc_id, COALESCE(source, '') AS part, COALESCE(text, '') AS text,
           regexp_extract_all(COALESCE(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
flags AS (
    SELECT d.doc_id, part, COALESCE(l.quality = 1, FALSE) AS good, COALESCE(l.toxic = 1, FALSE) AS toxic,
           map {'A': len(w) < 50,
                'B': 100 * len(list_distinct(w)) < 65 * len(w),
                'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
                'D': regexp_matches(text, '[#$%&*|]'),
                'E': d.doc_id > MIN(d.doc_id) OVER (PARTITION BY text)} AS fails
    FROM words d LEFT JOIN labels l ON l.doc_id = d.doc_id
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
cells AS (
    SELECT part, fails, COUNT(*) AS n, COUNT(*) FILTER (good) AS good, COUNT(*) FILTER (toxic) AS toxic
    FROM flags GROUP BY part, fails
),
steps AS (
    SELECT part, filter_order, step, substr(filter_order, step, 1) AS letter, n, good, toxic,
           fails[substr(filter_order, step, 1)] AS here,
           len(list_filter(string_split(substr(filter_order, 1, step - 1), ''), lambda x: fails[x])) > 0 AS before,
           len(list_filter(map_values(fails), lambda x: x)) AS failures
    FROM cells, orders, range(1, 6) s(step)
),
counts AS (
    SELECT part, filter_order, CAST(step AS INT) AS step, letter,
           COALESCE(SUM(n) FILTER (NOT here AND NOT before), 0) AS kept,
           COALESCE(SUM(n) FILTER (here AND NOT before), 0) AS removed,
           COALESCE(SUM(n) FILTER (here AND before), 0) AS redundant,
           COALESCE(SUM(n) FILTER (here AND failures = 1), 0) AS unique_fails,
           COALESCE(SUM(good) FILTER (here AND NOT before), 0) AS good_lost,
           COALESCE(SUM(toxic) FILTER (here AND NOT before), 0) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       SUM(removed) OVER (PARTITION BY part, letter) AS shapley
FROM counts
