-- Leads contacted, won after contact, and the mean hours between.
SELECT count(*) AS opportunities, count(contacted_at) AS contacted, count(won_at) AS won_after_contact,
       avg((epoch_us(won_at) - epoch_us(contacted_at)) / 3600000000.0) AS mean_hours
FROM {{funnel_durations}}
