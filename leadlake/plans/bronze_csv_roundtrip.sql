-- Landed activities as CSV would return them: empty text reads back as NULL.
SELECT activity_id, opportunity_id, user_id, nullif(campaign_id, '') AS campaign_id,
       nullif(activity_type, '') AS activity_type, activity_date, nullif(notes, '') AS notes,
       nullif(run_id, '') AS run_id, run_timestamp
FROM activities
