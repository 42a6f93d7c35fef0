-- Rows of each event's latest fetch in raw_results, repeats kept once (DuckDB dialect).
WITH kept AS (
    SELECT event, no, results, stipulations, times, page_id, scraped_at
    FROM raw_results
    WHERE event IS NOT NULL
      AND NOT coalesce(lower(trim(results)) = 'results' OR lower(trim(no)) IN ('no', 'no.'), false)
),
latest AS (
    SELECT event, arg_max(page_id, (scraped_at, page_id)) AS page_id
    FROM kept
    GROUP BY event
)
SELECT DISTINCT k.*
FROM kept AS k
JOIN latest AS l ON k.event = l.event AND k.page_id = l.page_id
