-- Dense ids for names and races.
WITH statewide AS (
    SELECT coalesce(CASE WHEN regexp_full_match(election_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(election_date, '%Y-%m-%d') END, CASE WHEN regexp_full_match(election_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(election_date, '%m/%d/%Y') END, CASE WHEN regexp_full_match(election_date, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(election_date, '%B %d, %Y') END)::DATE AS election_date,
           contest_name, upper(candidate_name) AS candidate_name, party_name, party_id,
           incumbent_flag, write_in_flag, vote_total
    FROM results
    WHERE county_name = 'State Totals'
), typed AS (
    SELECT * FROM statewide WHERE election_date IS NOT NULL
), cands AS (
    SELECT DISTINCT contest_name, election_date, candidate_name, party_name, party_id,
           incumbent_flag, write_in_flag, vote_total
    FROM typed
), keys AS (
    SELECT DISTINCT contest_name, election_date, candidate_name FROM typed
), names AS (
    SELECT candidate_name, dense_rank() OVER (ORDER BY candidate_name) - 1 AS cid FROM (SELECT DISTINCT candidate_name FROM keys)
), races AS (
    SELECT contest_name, election_date, dense_rank() OVER (ORDER BY contest_name NULLS FIRST, election_date) - 1 AS rid
    FROM (SELECT DISTINCT contest_name, election_date FROM keys)
)
SELECT k.contest_name, k.election_date, k.candidate_name, n.cid, r.rid
FROM keys k JOIN names n USING (candidate_name)
JOIN races r ON r.contest_name IS NOT DISTINCT FROM k.contest_name AND r.election_date = k.election_date
