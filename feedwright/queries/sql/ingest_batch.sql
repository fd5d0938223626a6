SELECT unnest(['test.covid', 'test.error']) AS table_name, unnest([count(*) - count(error), count(error)]) AS table_rows
FROM judged_covid
