-- Earliest election strictly after each distinct transaction date.
WITH d AS (
    SELECT DISTINCT coalesce(CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(transaction_date, '%Y-%m-%d') END, CASE WHEN regexp_full_match(transaction_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(transaction_date, '%m/%d/%Y') END, CASE WHEN regexp_full_match(transaction_date, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(transaction_date, '%B %d, %Y') END)::DATE AS transaction_date FROM contributions
)
SELECT transaction_date, (SELECT min(election_date) FROM election_calendar WHERE election_date > d.transaction_date) AS next_election
FROM d WHERE transaction_date IS NOT NULL
