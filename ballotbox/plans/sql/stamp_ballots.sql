-- Expected result of stamp_ballots, for DuckDB over the input tables as views.
WITH stamped AS (
    SELECT DISTINCT ballot_id, voter_id, candidate_id,
           date_trunc('second', coalesce(voting_time, received_at)) AS voting_time,
           1 AS vote
    FROM ballot_casts
)
SELECT * FROM stamped
