WITH listings AS (
    SELECT * EXCLUDE (hours), hours.Monday AS "hours.Monday", hours.Tuesday AS "hours.Tuesday",
        hours.Wednesday AS "hours.Wednesday", hours.Thursday AS "hours.Thursday", hours.Friday AS "hours.Friday",
        hours.Saturday AS "hours.Saturday", hours.Sunday AS "hours.Sunday"
    FROM stored_businesses
),
cells AS (
    SELECT 'stored_reviews' AS table_name, column_name, string
    FROM stored_reviews UNPIVOT INCLUDE NULLS (string FOR column_name IN (review_id, user_id, business_id, date, text))
    UNION ALL BY NAME
    SELECT 'stored_reviews' AS table_name, column_name, number
    FROM stored_reviews UNPIVOT INCLUDE NULLS (number FOR column_name IN (stars, useful, funny, cool))
    UNION ALL BY NAME
    SELECT 'stored_businesses' AS table_name, column_name, string
    FROM listings UNPIVOT INCLUDE NULLS (
        string FOR column_name IN (COLUMNS(* EXCLUDE (latitude, longitude, stars, review_count, is_open))))
    UNION ALL BY NAME
    SELECT 'stored_businesses' AS table_name, column_name, number
    FROM listings UNPIVOT INCLUDE NULLS (number FOR column_name IN (latitude, longitude, stars, review_count, is_open))
    UNION ALL BY NAME
    SELECT 'stored_covid' AS table_name, column_name, string
    FROM stored_covid UNPIVOT INCLUDE NULLS (string FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(string) - count(number) AS null_count,
    count(DISTINCT string) + count(DISTINCT number) AS distinct_count,
    min(number) FILTER (NOT isnan(number)) AS min_number, max(number) FILTER (NOT isnan(number)) AS max_number,
    max(length(string)) AS max_length
FROM cells
GROUP BY ALL
