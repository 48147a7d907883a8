-- Activities with opportunity stage and counselor and campaign platform and source.
SELECT a.activity_id, a.user_id, a.opportunity_id, a.campaign_id, a.activity_type, a.activity_date,
       o.stage AS opportunity_stage, o.assigned_counselor_id AS counselor_id,
       c.platform, c.campaign_source
FROM {{silver_activities}} a
LEFT JOIN {{silver_opportunities}} o ON a.opportunity_id = o.opportunity_id
LEFT JOIN {{campaigns_current}} c ON a.campaign_id = c.campaign_id
