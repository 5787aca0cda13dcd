WITH shares AS (
    SELECT
        week_start, category_l1, brand, sum(paid) AS revenue,
        sum(paid) / sum(sum(paid)) OVER (PARTITION BY week_start, category_l1) AS share
    FROM ({{shop_events}})
    WHERE paid > 0
    GROUP BY week_start, category_l1, brand
)
SELECT
    *,
    (
        SELECT sum(if(earlier.brand = s.brand, earlier.share, 0))
        FROM shares earlier
        WHERE earlier.week_start = s.week_start - 7 AND earlier.category_l1 = s.category_l1
    ) AS prev_share
FROM shares s
