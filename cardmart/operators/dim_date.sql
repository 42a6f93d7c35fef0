-- The calendar: one row per day from 1988-01-01 to 2035-12-31 (DuckDB dialect).
SELECT
    CAST(strftime(d, '%Y%m%d') AS BIGINT) AS dim_date_key,
    CAST(d AS DATE) AS date_day,
    CAST(year(d) AS BIGINT) AS year,
    CAST(month(d) AS BIGINT) AS month,
    CAST(day(d) AS BIGINT) AS day,
    CAST(quarter(d) AS BIGINT) AS quarter,
    strftime(d, '%A') AS day_name,
    CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
    CAST(strftime(d, '%U') AS BIGINT) AS week_of_year,
    CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
    CAST(last_day(d) AS DATE) AS last_day_of_month,
    dayofweek(d) IN (0, 6) AS is_weekend
FROM range(DATE '1988-01-01', DATE '2036-01-01', INTERVAL 1 DAY) AS t(d)
