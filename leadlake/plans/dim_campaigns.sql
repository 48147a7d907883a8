-- Current campaigns with a surrogate key fixed by campaign id.
SELECT sha256('campaign|' || CAST(campaign_id AS VARCHAR)) AS campaign_sk, *
FROM {{campaigns_current}}
