-- Distinct filed recipient names in ballot order, with row counts.
SELECT recipient_candidate_name,
       CASE WHEN position(', ' IN upper(recipient_candidate_name)) > 0
            THEN regexp_replace(upper(recipient_candidate_name), '^(.*), (.*)$', '\2 \1', 's')
            ELSE upper(recipient_candidate_name) END AS name_normalized,
       count(*) AS rows
FROM contributions GROUP BY recipient_candidate_name
