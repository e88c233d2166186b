-- Expected result of scoreboard, for DuckDB over the input tables as views.
WITH cflat AS (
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
board AS (
    SELECT r.candidate_id, r.candidate_name, r.party_affiliation,
           CAST(coalesce((SELECT sum(vote) FROM counted c WHERE c.candidate_id = r.candidate_id), 0) AS BIGINT) AS total_votes
    FROM roster r
)
SELECT candidate_id, candidate_name, party_affiliation, total_votes,
       CASE WHEN sum(total_votes) OVER () = 0 THEN 0.0
            ELSE CAST(total_votes AS DOUBLE) / sum(total_votes) OVER () END AS share,
       CAST(row_number() OVER (ORDER BY total_votes DESC, candidate_id) AS INTEGER) AS position
FROM board
