SELECT claim_type, beneficiary_id, claim_id, count(*) AS rows_held
FROM typed_claims
ANTI JOIN beneficiary_summary USING (desynpuf_id)
GROUP BY ALL
