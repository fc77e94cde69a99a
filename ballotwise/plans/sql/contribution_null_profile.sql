-- Present values per column of the raw export.
WITH c AS (
    SELECT count(*) AS n, count(transaction_id) AS transaction_id, count(recipient_candidate_name) AS recipient_candidate_name,
           count(election) AS election, count(election_cycle) AS election_cycle, count(transaction_date) AS transaction_date,
           count(transaction_amount) AS transaction_amount, count(donor_entity_type) AS donor_entity_type,
           count(donor_name) AS donor_name, count(donor_zip) AS donor_zip, count(donor_organization) AS donor_organization,
           count(recipient_committee_name) AS recipient_committee_name, count(recipient_candidate_office) AS recipient_candidate_office,
           count(recipient_candidate_district) AS recipient_candidate_district, count(loaded_at) AS loaded_at
    FROM contributions
)
SELECT column_name, non_null, n AS rows, non_null < n AS has_null
FROM c UNPIVOT (non_null FOR column_name IN (transaction_id, recipient_candidate_name, election, election_cycle, transaction_date,
    transaction_amount, donor_entity_type, donor_name, donor_zip, donor_organization, recipient_committee_name,
    recipient_candidate_office, recipient_candidate_district, loaded_at))
