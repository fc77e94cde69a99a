-- Filing rows dated before 2018.
SELECT * FROM (
    SELECT transaction_id, loaded_at, coalesce(CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(transaction_date, '%Y-%m-%d') END, CASE WHEN regexp_full_match(transaction_date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(transaction_date, '%m/%d/%Y') END, CASE WHEN regexp_full_match(transaction_date, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(transaction_date, '%B %d, %Y') END)::DATE AS transaction_date, transaction_amount FROM contributions
) WHERE transaction_date < DATE '2018-01-01'
