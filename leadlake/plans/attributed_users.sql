-- Attributed users with platform, source, net revenue and whether they ever paid.
SELECT f.user_id, f.campaign_id, c.platform, c.campaign_source,
       coalesce(r.net_revenue, 0) AS net_revenue, coalesce(r.has_paid, false) AS has_paid
FROM {{first_campaign}} f
LEFT JOIN {{campaigns_current}} c ON f.campaign_id = c.campaign_id
LEFT JOIN (SELECT user_id, sum(net_amount) AS net_revenue, bool_or(payment_status = 'SUCCESS') AS has_paid
           FROM {{fact_payments}} WHERE user_id IS NOT NULL GROUP BY user_id) r ON f.user_id = r.user_id
