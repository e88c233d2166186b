-- Expected result of compact_voter_feed, for DuckDB over the input tables as views.
WITH fmsg AS (
    SELECT topic_partition, log_offset, log_time, msg_key, msg_value,
           CASE WHEN msg_value IS NULL THEN NULL ELSE decode(msg_value) END AS s
    FROM voter_feed
),
fobj AS (
    SELECT *,
           CASE WHEN s IS NULL OR s = '' THEN false
                WHEN json_valid(s) THEN json_type(s) = 'OBJECT'
                ELSE false END AS is_object
    FROM fmsg
),
fdecoded AS (
    SELECT topic_partition, log_offset, log_time, msg_key, msg_value, is_object,
           s->>'$.voter_id' AS voter_id,
           s->>'$.voter_name' AS voter_name,
           CASE WHEN regexp_matches(s->>'$.date_of_birth', '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(s->>'$.date_of_birth', 1, 10) AS DATE) END AS date_of_birth,
           s->>'$.gender' AS gender,
           s->>'$.nationality' AS nationality,
           s->>'$.registration_number' AS registration_number,
           s->>'$.address_street' AS address_street,
           s->>'$.address_city' AS address_city,
           s->>'$.address_state' AS address_state,
           s->>'$.address_country' AS address_country,
           s->>'$.address_postcode' AS address_postcode,
           s->>'$.email' AS email,
           s->>'$.phone_number' AS phone_number,
           s->>'$.picture' AS picture,
           CASE WHEN regexp_matches(s->>'$.registered_age', '^\s*[+-]?[0-9]+(\.0*)?\s*$')
                THEN try_cast(regexp_replace(trim(s->>'$.registered_age'), '\.0*$', '') AS INTEGER) END AS registered_age
    FROM fobj
),
usable AS (
    SELECT *, msg_value IS NULL AS deleted,
           row_number() OVER (PARTITION BY msg_key ORDER BY log_time DESC, log_offset DESC) AS rn
    FROM fdecoded
    WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR (is_object AND voter_id IS NOT NULL))
)
SELECT decode(msg_key) AS voter_id, log_time AS last_log_time,
       voter_name, date_of_birth, gender, nationality, registration_number, address_street, address_city, address_state, address_country, address_postcode, email, phone_number, picture, registered_age
FROM usable WHERE rn = 1 AND NOT deleted
