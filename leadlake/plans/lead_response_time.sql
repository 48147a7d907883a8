-- Hours from lead creation to the first call or meeting at or after it, per counselor and platform.
WITH touches AS (
  SELECT opportunity_id, call_datetime AS t FROM {{silver_calls}}
  UNION ALL
  SELECT opportunity_id, activity_date FROM {{silver_activities}}
  WHERE activity_type IN ('MEETING_SCHEDULED', 'MEETING_HELD')
), first AS (
  SELECT o.opportunity_id, min(t.t) AS first_touch
  FROM touches t JOIN {{silver_opportunities}} o ON t.opportunity_id = o.opportunity_id
  WHERE t.t >= o.created_at
  GROUP BY o.opportunity_id
)
SELECT o.assigned_counselor_id AS counselor_id, c.platform, count(*) AS leads,
       count(f.first_touch) AS leads_reached,
       avg((epoch_us(f.first_touch) - epoch_us(o.created_at)) / 3600000000.0) AS avg_hours,
       max((epoch_us(f.first_touch) - epoch_us(o.created_at)) / 3600000000.0) AS max_hours
FROM {{silver_opportunities}} o
LEFT JOIN first f ON o.opportunity_id = f.opportunity_id
LEFT JOIN {{campaigns_current}} c ON o.campaign_id = c.campaign_id
GROUP BY 1, 2
