WITH cells AS (
    SELECT a.mask AS mask_a, a.k AS k_a, b.mask AS mask_b, b.k AS k_b, grouping(a.cluster, b.cluster) AS margin,
           count(*) AS n, count(*) * (count(*) - 1) / 2 AS couples
    FROM labelled_users a JOIN labelled_users b USING (origin, row_no)
    WHERE origin = 'dump' AND (a.mask, a.k) < (b.mask, b.k)
    GROUP BY a.mask, a.k, b.mask, b.k, CUBE (a.cluster, b.cluster)
),
sums AS (
    SELECT mask_a, k_a, mask_b, k_b, max(n) AS n,
           sum(couples) FILTER (margin = 0) AS agreed,
           sum(couples) FILTER (margin IN (1, 2)) / 2 AS at_best,
           sum(couples) FILTER (margin = 1) * sum(couples) FILTER (margin = 2) / greatest(max(couples), 1) AS by_chance
    FROM cells
    GROUP BY ALL
)
SELECT mask_a, k_a, mask_b, k_b, n,
       if(at_best = by_chance, 1, (agreed - by_chance) / (at_best - by_chance)) AS adjusted_rand
FROM sums
