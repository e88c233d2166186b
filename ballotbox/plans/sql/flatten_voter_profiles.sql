-- Expected result of flatten_voter_profiles, for DuckDB over the input tables as views.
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
)
SELECT response_id, result_index, voter_id, voter_name, date_of_birth, gender, nationality, registration_number, address_street, address_city, address_state, address_country, address_postcode, email, phone_number, picture, registered_age FROM vcols
