SELECT claim_type, beneficiary_id, claim_id, claim_pk, missing_hcc_count, missing_hcc_categories
FROM revenue_leakage_flags
WHERE is_potential_revenue_leakage
