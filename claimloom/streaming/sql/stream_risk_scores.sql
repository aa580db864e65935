SELECT beneficiary_id, unique_hcc_count, total_hcc_score, risk_tier, top_hccs
FROM patient_risk_scores
