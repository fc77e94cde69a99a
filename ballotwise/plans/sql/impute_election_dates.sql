-- Parsed election, else the next election after the cycle year starts.
WITH p AS (
    SELECT transaction_id, loaded_at, coalesce(CASE WHEN regexp_full_match(election, '\d{4}-\d{2}-\d{2}') THEN try_strptime(election, '%Y-%m-%d') END, CASE WHEN regexp_full_match(election, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(election, '%m/%d/%Y') END, CASE WHEN regexp_full_match(election, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(election, '%B %d, %Y') END)::DATE AS election_parsed,
           CASE WHEN election_cycle BETWEEN 1 AND 9999 THEN make_date(election_cycle, 1, 1) END AS cycle_start
    FROM contributions
), f AS (
    SELECT *, coalesce(election_parsed,
        (SELECT min(election_date) FROM election_calendar WHERE election_date > p.cycle_start)) AS election_date
    FROM p
)
SELECT transaction_id, loaded_at, election_parsed, election_date,
       (election_parsed IS NULL AND election_date IS NOT NULL) AS imputed
FROM f
