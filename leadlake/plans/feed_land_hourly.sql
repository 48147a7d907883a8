-- Delivered records with their entity and zero-padded arrival year, month, day and hour.
SELECT 'payments' AS entity, strftime(arrived_at, '%Y') AS year, strftime(arrived_at, '%m') AS month,
       strftime(arrived_at, '%d') AS day, strftime(arrived_at, '%H') AS hour, line
FROM payment_feed WHERE line <> ''
UNION ALL
SELECT 'campaigns', strftime(arrived_at, '%Y'), strftime(arrived_at, '%m'), strftime(arrived_at, '%d'),
       strftime(arrived_at, '%H'), line
FROM campaign_feed WHERE line <> ''
