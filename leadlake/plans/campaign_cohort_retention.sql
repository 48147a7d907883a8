-- Per attributed campaign: first-time payers and repeat payment within 30, 60, 90 days.
WITH ok AS (
  SELECT user_id, payment_id, payment_datetime FROM {{payments_current}}
  WHERE payment_status = 'SUCCESS' AND user_id IS NOT NULL AND payment_datetime IS NOT NULL
), first AS (
  SELECT user_id, payment_id AS first_id, payment_datetime AS first_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY payment_datetime, payment_id) AS rn FROM ok)
  WHERE rn = 1
), rep AS (
  SELECT f.user_id,
         bool_or((epoch_us(o.payment_datetime) - epoch_us(f.first_at)) / 86400000000.0 <= 30) AS r30,
         bool_or((epoch_us(o.payment_datetime) - epoch_us(f.first_at)) / 86400000000.0 <= 60) AS r60,
         bool_or((epoch_us(o.payment_datetime) - epoch_us(f.first_at)) / 86400000000.0 <= 90) AS r90
  FROM first f JOIN ok o ON o.user_id = f.user_id AND o.payment_id <> f.first_id
  GROUP BY f.user_id
)
SELECT a.campaign_id, c.platform, count(*) AS payers,
       count(*) FILTER (WHERE coalesce(r.r30, false)) AS repeat_30d,
       count(*) FILTER (WHERE coalesce(r.r60, false)) AS repeat_60d,
       count(*) FILTER (WHERE coalesce(r.r90, false)) AS repeat_90d,
       count(*) FILTER (WHERE coalesce(r.r30, false)) / count(*) AS share_30d,
       count(*) FILTER (WHERE coalesce(r.r60, false)) / count(*) AS share_60d,
       count(*) FILTER (WHERE coalesce(r.r90, false)) / count(*) AS share_90d
FROM first f
JOIN {{first_campaign}} a ON f.user_id = a.user_id
LEFT JOIN {{campaigns_current}} c ON a.campaign_id = c.campaign_id
LEFT JOIN rep r ON f.user_id = r.user_id
GROUP BY a.campaign_id, c.platform
