-- Expected result of corrupt_vote_messages, for DuckDB over the input tables as views.
WITH vmsg AS (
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
)
SELECT topic_partition, log_offset, log_time,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN octet_length(msg_value) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'bad_json'
            ELSE 'missing_id' END AS reason
FROM vobj
WHERE msg_value IS NULL OR NOT is_object
   OR s->>'$.voter_id' IS NULL OR s->>'$.candidate_id' IS NULL
