-- Return on spend, cost per click and cost per lead of each current campaign.
WITH leads AS (
  SELECT campaign_id, count(*) AS leads FROM {{silver_opportunities}}
  WHERE campaign_id IS NOT NULL GROUP BY campaign_id
), att AS (
  SELECT campaign_id, count(*) AS attributed_users, sum(net_revenue) AS net_revenue
  FROM {{attributed_users}} GROUP BY campaign_id
), base AS (
  SELECT c.campaign_id, c.platform, c.daily_spend, c.clicks,
         coalesce(l.leads, 0) AS leads, coalesce(a.attributed_users, 0) AS attributed_users,
         CAST(coalesce(a.net_revenue, 0) AS BIGINT) AS net_revenue
  FROM {{campaigns_current}} c
  LEFT JOIN leads l ON c.campaign_id = l.campaign_id
  LEFT JOIN att a ON c.campaign_id = a.campaign_id
)
SELECT *, CASE WHEN daily_spend <> 0 THEN CAST(net_revenue - daily_spend AS DOUBLE) / daily_spend END AS roi,
       CASE WHEN clicks <> 0 THEN CAST(daily_spend AS DOUBLE) / clicks END AS cost_per_click,
       CASE WHEN leads <> 0 THEN CAST(daily_spend AS DOUBLE) / leads END AS cost_per_lead
FROM base
