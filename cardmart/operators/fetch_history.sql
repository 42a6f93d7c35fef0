-- Per page url: fetches, failures, first and last fetch, distinct successful versions (DuckDB dialect).
SELECT
    url,
    count(*) AS n_fetches,
    CAST(count_if(status <> 200 OR html IS NULL OR trim(html) = '') AS BIGINT) AS n_failed,
    min(fetched_at) AS first_fetch,
    max(fetched_at) AS last_fetch,
    count(DISTINCT CASE WHEN status = 200 AND html IS NOT NULL AND trim(html) <> '' THEN html END) AS n_versions
FROM event_pages
GROUP BY url
