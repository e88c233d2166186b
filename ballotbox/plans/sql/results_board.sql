-- Expected result of results_board, for DuckDB over the input tables as views.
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
vmsg AS (
    SELECT topic_partition, log_offset, log_time, msg_value,
           CASE WHEN msg_value IS NULL THEN NULL ELSE decode(msg_value) END AS s
    FROM vote_feed
),
vobj AS (
    SELECT *,
           CASE WHEN s IS NULL OR s = '' THEN false
                WHEN json_valid(s) THEN json_type(s) = 'OBJECT'
                ELSE false END AS is_object
    FROM vmsg
),
decoded AS (
    SELECT topic_partition, log_offset, log_time,
           s->>'$.voter_id' AS voter_id,
           s->>'$.candidate_id' AS candidate_id,
           s->>'$.candidate_name' AS candidate_name,
           s->>'$.party_affiliation' AS party_affiliation,
           s->>'$.photo_url' AS photo_url,
           coalesce(
               CASE WHEN json_type(s, '$.address') = 'OBJECT' THEN s->>'$.address.state' END,
               s->>'$.address_state') AS state,
           CASE WHEN regexp_matches(s->>'$.voting_time', '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                    THEN try_strptime(s->>'$.voting_time', '%Y-%m-%d %H:%M:%S')
                WHEN regexp_matches(s->>'$.voting_time', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
                    THEN try_strptime(s->>'$.voting_time', '%Y-%m-%dT%H:%M:%SZ')
           END AS voting_time,
           CASE WHEN s->>'$.vote' IS NULL THEN 1
                WHEN regexp_matches(s->>'$.vote', '^\s*[+-]?[0-9]+(\.0*)?\s*$') THEN try_cast(regexp_replace(trim(s->>'$.vote'), '\.0*$', '') AS INTEGER)
           END AS vote
    FROM vobj
    WHERE is_object
),
countable AS (
    SELECT * FROM decoded WHERE voter_id IS NOT NULL AND candidate_id IS NOT NULL
),
counted_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY voter_id
                                 ORDER BY voting_time NULLS LAST, log_time, topic_partition, log_offset) AS rn
    FROM countable
),
counted AS (
    SELECT * EXCLUDE (rn) FROM counted_ranked WHERE rn = 1
),
totals AS (
    SELECT candidate_id, candidate_name, party_affiliation, photo_url, CAST(sum(vote) AS BIGINT) AS total_votes
    FROM counted
    GROUP BY ALL
),
leader AS (
    SELECT * FROM totals WHERE total_votes IS NOT NULL ORDER BY total_votes DESC, candidate_id LIMIT 1
)
SELECT (SELECT count(*) FROM roll) AS voter_count,
       (SELECT count(*) FROM roster) AS candidate_count,
       l.candidate_id AS leader_id, l.candidate_name AS leader_name, l.party_affiliation AS leader_party,
       l.photo_url AS leader_photo_url, l.total_votes AS leader_votes
FROM (SELECT 1) one LEFT JOIN leader l ON true
