-- Lifetime value per platform under first-campaign attribution.
SELECT platform, count(*) AS attributed_users, count(*) FILTER (WHERE has_paid) AS paying_users,
       CAST(sum(net_revenue) AS BIGINT) AS net_revenue,
       CAST(sum(net_revenue) AS DOUBLE) / count(*) AS ltv
FROM {{attributed_users}} GROUP BY platform
