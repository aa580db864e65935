SELECT * EXCLUDE (version)
FROM typed_claims
QUALIFY row_number() OVER (PARTITION BY claim_type, desynpuf_id, clm_id ORDER BY version DESC) = 1
