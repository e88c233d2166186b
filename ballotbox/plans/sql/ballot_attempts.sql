-- Expected result of ballot_attempts, for DuckDB over the input tables as views.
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
cflat AS (
    SELECT response_id, fetched_at, party,
           CAST(unnest(range(len(results))) AS INTEGER) AS result_index,
           unnest(results) AS p
    FROM candidate_profiles
    WHERE status_code = 200
),
ccols AS (
    SELECT response_id, result_index, fetched_at,
           p['login']['uuid'] AS candidate_id,
           CASE WHEN p['name']['first'] IS NULL AND p['name']['last'] IS NULL THEN NULL
                ELSE concat_ws(' ', p['name']['first'], p['name']['last']) END AS candidate_name,
           party AS party_affiliation,
           p['location']['timezone']['description'] AS place_of_birth,
           p['login']['sha256'] AS promises,
           p['picture']['large'] AS photo_url
    FROM cflat
),
cranked AS (
    SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY fetched_at, response_id, result_index) AS rn
    FROM ccols
    WHERE candidate_id IS NOT NULL AND NOT (coalesce(length(candidate_id) > 255, false) OR coalesce(length(candidate_name) > 255, false) OR coalesce(length(party_affiliation) > 255, false) OR coalesce(length(place_of_birth) > 255, false))
),
roster AS (
    SELECT candidate_id, candidate_name, party_affiliation, place_of_birth, promises, photo_url FROM cranked WHERE rn = 1
),
stamped AS (
    SELECT DISTINCT ballot_id, voter_id, candidate_id,
           date_trunc('second', coalesce(voting_time, received_at)) AS voting_time,
           1 AS vote
    FROM ballot_casts
),
valid AS (
    SELECT s.* FROM stamped s
    WHERE s.voter_id IN (SELECT voter_id FROM roll)
      AND s.candidate_id IN (SELECT candidate_id FROM roster)
),
admitted AS (
    SELECT *, row_number() OVER (PARTITION BY voter_id ORDER BY voting_time, ballot_id) AS rn FROM valid
),
ledger AS (
    SELECT voter_id, candidate_id, voting_time, vote, ballot_id FROM admitted WHERE rn = 1
)
SELECT s.voter_id,
       count(*) AS ballots,
       count(*) FILTER (WHERE s.ballot_id IN (SELECT ballot_id FROM valid)) AS valid_ballots,
       min(s.voting_time) AS first_time,
       max(s.voting_time) AS last_time,
       any_value(l.candidate_id) AS admitted_candidate_id
FROM stamped s LEFT JOIN ledger l ON s.voter_id = l.voter_id
WHERE s.voter_id IS NOT NULL
GROUP BY s.voter_id
