WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS next_start FROM gold_products
)
SELECT product_id, 'no_current' AS rule, 1 AS violations FROM versions GROUP BY 1 HAVING NOT bool_or(is_current)
UNION ALL SELECT product_id, 'many_current', count(*) FROM versions WHERE is_current GROUP BY 1 HAVING count(*) > 1
UNION ALL SELECT product_id, 'flag_mismatch', count(*) FROM versions WHERE is_current <> (valid_to IS NULL) GROUP BY 1
UNION ALL SELECT product_id, 'empty_interval', count(*) FROM versions WHERE valid_to <= valid_from GROUP BY 1
UNION ALL SELECT product_id, 'overlap', count(*) FROM versions WHERE coalesce(valid_to, 'infinity') > next_start GROUP BY 1
UNION ALL SELECT product_id, 'gap', count(*) FROM versions WHERE valid_to < next_start GROUP BY 1
