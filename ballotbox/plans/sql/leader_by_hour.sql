-- Expected result of leader_by_hour, for DuckDB over the input tables as views.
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
timed AS (SELECT *, date_trunc('hour', voting_time) AS h FROM counted WHERE voting_time IS NOT NULL),
hours AS (
    SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS hour_start FROM timed
),
running AS (
    SELECT hours.hour_start, t.candidate_id, CAST(sum(t.vote) AS BIGINT) AS total
    FROM hours JOIN timed t ON t.h <= hours.hour_start
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY total DESC NULLS LAST, candidate_id) AS rn,
           CAST(sum(total) OVER (PARTITION BY hour_start) AS BIGINT) AS votes_so_far
    FROM running
)
SELECT hour_start, candidate_id AS leader_id, total AS leader_votes, votes_so_far FROM ranked WHERE rn = 1
