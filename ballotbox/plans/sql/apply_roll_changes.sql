-- Expected result of apply_roll_changes, for DuckDB over the input tables as views.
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
changes AS (
    SELECT DISTINCT * FROM roll_changes
    WHERE op IN ('update', 'delete') 
      AND voter_id IN (SELECT voter_id FROM roll)
),
first_delete AS (
    SELECT voter_id, min((changed_at, change_id)) AS deleted_by, min(changed_at) AS removed_at
    FROM changes WHERE op = 'delete' GROUP BY voter_id
),
applied AS (
    SELECT c.* FROM changes c LEFT JOIN first_delete d USING (voter_id)
    WHERE c.op = 'update' AND (d.deleted_by IS NULL OR (c.changed_at, c.change_id) < d.deleted_by)
),
latest AS (
    SELECT voter_id,
           arg_max(voter_name, (changed_at, change_id)) FILTER (WHERE voter_name IS NOT NULL) AS new_voter_name,
           arg_max(address_street, (changed_at, change_id)) FILTER (WHERE address_street IS NOT NULL) AS new_address_street,
           arg_max(address_city, (changed_at, change_id)) FILTER (WHERE address_city IS NOT NULL) AS new_address_city,
           arg_max(address_state, (changed_at, change_id)) FILTER (WHERE address_state IS NOT NULL) AS new_address_state,
           arg_max(address_postcode, (changed_at, change_id)) FILTER (WHERE address_postcode IS NOT NULL) AS new_address_postcode,
           arg_max(email, (changed_at, change_id)) FILTER (WHERE email IS NOT NULL) AS new_email,
           arg_max(phone_number, (changed_at, change_id)) FILTER (WHERE phone_number IS NOT NULL) AS new_phone_number
    FROM applied GROUP BY voter_id
)
SELECT r.voter_id, coalesce(u.new_voter_name, r.voter_name) AS voter_name, r.date_of_birth, r.gender, r.nationality, r.registration_number, coalesce(u.new_address_street, r.address_street) AS address_street, coalesce(u.new_address_city, r.address_city) AS address_city, coalesce(u.new_address_state, r.address_state) AS address_state, r.address_country, coalesce(u.new_address_postcode, r.address_postcode) AS address_postcode, coalesce(u.new_email, r.email) AS email, coalesce(u.new_phone_number, r.phone_number) AS phone_number, r.picture, r.registered_age
FROM roll r LEFT JOIN latest u USING (voter_id)
WHERE r.voter_id NOT IN (SELECT voter_id FROM first_delete)
