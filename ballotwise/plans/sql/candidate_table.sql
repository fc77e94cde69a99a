-- Distinct statewide candidate rows over all eight columns.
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
)
SELECT contest_name, election_date, candidate_name, party_name, incumbent_flag, write_in_flag, vote_total, party_id
FROM cands
