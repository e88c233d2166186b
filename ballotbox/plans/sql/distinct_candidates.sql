-- Expected result of distinct_candidates, for DuckDB over the input tables as views.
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
)
SELECT count(DISTINCT p['login']['uuid']) AS candidates FROM cflat
