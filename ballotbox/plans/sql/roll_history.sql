-- Expected result of roll_history, for DuckDB over the input tables as views.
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
steps AS (
    SELECT voter_id, NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS change_id, 0 AS is_base, voter_name, address_street, address_city, address_state, address_postcode, email, phone_number FROM roll
    UNION ALL
    SELECT voter_id, changed_at, change_id, 1 AS is_base, voter_name, address_street, address_city, address_state, address_postcode, email, phone_number FROM applied
),
versions AS (
    SELECT voter_id,
           CAST(row_number() OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id) - 1 AS INTEGER) AS version,
           changed_at AS valid_from,
           lead(changed_at) OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id) AS next_from,
           last_value(voter_name IGNORE NULLS) OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS voter_name,
           last_value(address_street IGNORE NULLS) OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS address_street,
           last_value(address_city IGNORE NULLS) OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS address_city,
           last_value(address_state IGNORE NULLS) OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS address_state,
           last_value(address_postcode IGNORE NULLS) OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS address_postcode,
           last_value(email IGNORE NULLS) OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS email,
           last_value(phone_number IGNORE NULLS) OVER (PARTITION BY voter_id ORDER BY is_base, changed_at, change_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phone_number
    FROM steps
)
SELECT v.voter_id, v.version, v.valid_from,
       CASE WHEN v.next_from IS NOT NULL THEN v.next_from
            WHEN d.voter_id IS NOT NULL THEN d.removed_at END AS valid_to,
       v.next_from IS NULL AND d.voter_id IS NOT NULL AS deleted,
       v.voter_name, v.address_street, v.address_city, v.address_state, v.address_postcode, v.email, v.phone_number
FROM versions v LEFT JOIN first_delete d USING (voter_id)
