-- Expected result of top_up_roster, for DuckDB over the input tables as views.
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
    SELECT fetched_at, response_id, result_index, candidate_id, candidate_name, party_affiliation, place_of_birth, promises, photo_url FROM cranked WHERE rn = 1
)
SELECT candidate_id, candidate_name, party_affiliation, place_of_birth, promises, photo_url FROM roster ORDER BY fetched_at, response_id, result_index LIMIT 3
