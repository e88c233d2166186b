-- Expected result of roll_feed_reconcile, for DuckDB over the input tables as views.
WITH vflat AS (
    SELECT response_id, fetched_at,
           CAST(unnest(range(len(results))) AS INTEGER) AS result_index,
           unnest(results) AS p
    FROM voter_profiles
    WHERE status_code = 200
),
vcols AS (
    SELECT response_id, result_index, fetched_at,
           p['login']['uuid'] AS voter_id,
           CASE WHEN p['name']['first'] IS NULL AND p['name']['last'] IS NULL THEN NULL
                ELSE concat_ws(' ', p['name']['first'], p['name']['last']) END AS voter_name,
           CASE WHEN regexp_matches(p['dob']['date'], '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(p['dob']['date'], 1, 10) AS DATE) END AS date_of_birth,
           p['gender'] AS gender,
           p['nat'] AS nationality,
           p['login']['username'] AS registration_number,
           CASE WHEN p['location']['street']['number'] IS NULL AND p['location']['street']['name'] IS NULL THEN NULL
                ELSE concat_ws(' ', CAST(p['location']['street']['number'] AS VARCHAR), p['location']['street']['name'])
           END AS address_street,
           p['location']['city'] AS address_city,
           p['location']['state'] AS address_state,
           p['location']['country'] AS address_country,
           p['location']['postcode'] AS address_postcode,
           p['email'] AS email,
           p['phone'] AS phone_number,
           p['picture']['large'] AS picture,
           p['registered']['age'] AS registered_age
    FROM vflat
),
vclass AS (
    SELECT *,
           CASE WHEN voter_id IS NULL THEN 'null_id'
                WHEN coalesce(length(voter_id) > 255, false) OR coalesce(length(voter_name) > 255, false) OR coalesce(length(gender) > 255, false) OR coalesce(length(nationality) > 255, false) OR coalesce(length(registration_number) > 255, false) OR coalesce(length(address_street) > 255, false) OR coalesce(length(address_city) > 255, false) OR coalesce(length(address_state) > 255, false) OR coalesce(length(address_country) > 255, false) OR coalesce(length(address_postcode) > 255, false) OR coalesce(length(email) > 255, false) OR coalesce(length(phone_number) > 255, false) THEN 'too_long' END AS reason
    FROM vcols
),
vranked AS (
    SELECT *, row_number() OVER (PARTITION BY voter_id ORDER BY fetched_at, response_id, result_index) AS rn
    FROM vclass
    WHERE reason IS NULL
),
roll AS (
    SELECT voter_id, voter_name, date_of_birth, gender, nationality, registration_number, address_street, address_city, address_state, address_country, address_postcode, email, phone_number, picture, registered_age FROM vranked WHERE rn = 1
),
fmsg AS (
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
announced AS (SELECT DISTINCT voter_id FROM fdecoded WHERE is_object AND voter_id IS NOT NULL)
SELECT voter_id, 'not_published' AS status FROM roll WHERE voter_id NOT IN (SELECT voter_id FROM announced)
UNION ALL
SELECT voter_id, 'not_on_roll' AS status FROM announced WHERE voter_id NOT IN (SELECT voter_id FROM roll)
