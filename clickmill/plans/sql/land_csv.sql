WITH cut AS (
    SELECT line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields
    FROM export_lines
    WHERE line <> 'event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session'
), sound AS (
    SELECT list_transform(fields, lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM cut
    WHERE len(fields) = 9 AND array_to_string(fields, ',') = line
)
SELECT
    f[1] AS event_time, f[2] AS event_type, f[3] AS product_id, f[4] AS category_id, f[5] AS category_code,
    f[6] AS brand, f[7] AS price, f[8] AS user_id, f[9] AS user_session
FROM sound
