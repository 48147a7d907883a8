-- Every landed users row with a key and version, normalised and shifted.
SELECT user_id, lower(trim(email)) AS email,
       array_to_string(list_transform(string_split(trim(name), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS proper_name,
       city, updated_at + INTERVAL 330 MINUTE AS updated_at, run_timestamp
FROM users WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
