-- Stored fetches that cannot be scraped, with the reason (DuckDB dialect).
SELECT page_id, url, status, reason
FROM (
    SELECT
        page_id, url, status,
        CASE WHEN status IS NULL OR status <> 200 THEN 'status'
             WHEN html IS NULL OR trim(html, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') = ''
                 THEN 'empty'
             WHEN NOT contains(html, '<') THEN 'unparsed' END AS reason
    FROM event_pages
)
WHERE reason IS NOT NULL
