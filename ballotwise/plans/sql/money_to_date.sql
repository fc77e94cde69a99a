-- Money per recipient name since the 2016 general through 2018-05-01.
WITH m AS (
    SELECT CASE WHEN position(', ' IN upper(recipient_candidate_name)) > 0
                THEN regexp_replace(upper(recipient_candidate_name), '^(.*), (.*)$', '\2 \1', 's')
                ELSE upper(recipient_candidate_name) END AS recipient_name,
           coalesce(CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(transaction_date, '%Y-%m-%d') END, CASE WHEN regexp_full_match(transaction_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(transaction_date, '%m/%d/%Y') END, CASE WHEN regexp_full_match(transaction_date, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(transaction_date, '%B %d, %Y') END)::DATE AS d, transaction_amount
    FROM contributions
), prev AS (
    SELECT max(election_date) AS p FROM election_calendar WHERE election_date < DATE '2018-06-05'
)
SELECT recipient_name,
       coalesce(sum(CASE WHEN d > (SELECT p FROM prev) AND d <= DATE '2018-05-01' THEN transaction_amount END), 0)::DECIMAL(18,2) AS money_to_date
FROM m GROUP BY recipient_name
