SELECT desire_rate,
       CASE WHEN desire_rate > 0 THEN CAST(round_even(CAST(1000 AS DOUBLE) / CAST(round(desire_rate * 10) AS BIGINT), 0) AS BIGINT) END AS one_in_n
FROM brand_kpis
