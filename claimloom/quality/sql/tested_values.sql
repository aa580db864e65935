-- The list of values of every column that must be filled, with its dataset's key column, if any.
SELECT
    dataset, key_column, unnest(map_keys(cells)) AS column_name,
    coalesce(unnest(map_values(cells)), []) AS entries
FROM (
    SELECT 'icd9_to_icd10_gem', NULL,
        MAP {'icd9_code': list(icd9_code), 'icd10_code': list(icd10_code)}
    FROM icd9_to_icd10_gem
    UNION ALL
    SELECT 'icd9_to_icd10_map', 'icd9_code',
        MAP {'icd9_code': list(icd9_code), 'icd10_code': list(icd10_code)}
    FROM icd9_to_icd10_map
    UNION ALL
    SELECT 'staged_beneficiaries', 'beneficiary_pk',
        MAP {'beneficiary_pk': list(beneficiary_pk), 'beneficiary_id': list(beneficiary_id)}
    FROM staged_beneficiaries
    UNION ALL
    SELECT 'staged_inpatient_claims', 'claim_pk',
        MAP {'claim_pk': list(claim_pk), 'beneficiary_id': list(beneficiary_id),
            'claim_id': list(claim_id)}
    FROM staged_inpatient_claims
    UNION ALL
    SELECT 'staged_outpatient_claims', 'claim_pk',
        MAP {'claim_pk': list(claim_pk), 'beneficiary_id': list(beneficiary_id),
            'claim_id': list(claim_id)}
    FROM staged_outpatient_claims
    UNION ALL
    SELECT 'staged_carrier_claims', 'claim_pk',
        MAP {'claim_pk': list(claim_pk), 'beneficiary_id': list(beneficiary_id),
            'claim_id': list(claim_id)}
    FROM staged_carrier_claims
    UNION ALL
    SELECT 'staged_icd10_codes', 'icd10_code',
        MAP {'icd10_code': list(icd10_code)}
    FROM staged_icd10_codes
    UNION ALL
    SELECT 'staged_ccsr_mappings', 'icd10_code',
        MAP {'icd10_code': list(icd10_code)}
    FROM staged_ccsr_mappings
    UNION ALL
    SELECT 'staged_hcc_mappings', 'icd10_code',
        MAP {'icd10_code': list(icd10_code)}
    FROM staged_hcc_mappings
    UNION ALL
    SELECT 'staged_hcc_coefficients', 'hcc_category',
        MAP {'hcc_category': list(hcc_category)}
    FROM staged_hcc_coefficients
    UNION ALL
    SELECT 'claim_diagnoses', NULL,
        MAP {'claim_pk': list(claim_pk), 'diagnosis_code': list(diagnosis_code),
            'icd9_code': list(icd9_code)}
    FROM claim_diagnoses
    UNION ALL
    SELECT 'diagnoses_with_ccsr', NULL,
        MAP {'claim_pk': list(claim_pk), 'diagnosis_code': list(diagnosis_code)}
    FROM diagnoses_with_ccsr
    UNION ALL
    SELECT 'diagnoses_with_hcc', NULL,
        MAP {'claim_pk': list(claim_pk), 'diagnosis_code': list(diagnosis_code)}
    FROM diagnoses_with_hcc
    UNION ALL
    SELECT 'claim_cost_by_diagnosis', NULL,
        MAP {'claim_pk': list(claim_pk), 'diagnosis_code': list(diagnosis_code)}
    FROM claim_cost_by_diagnosis
    UNION ALL
    SELECT 'beneficiary_conditions', 'beneficiary_id',
        MAP {'beneficiary_id': list(beneficiary_id)}
    FROM beneficiary_conditions
    UNION ALL
    SELECT 'mapping_coverage_by_claim_type', 'claim_type',
        MAP {'claim_type': list(claim_type)}
    FROM mapping_coverage_by_claim_type
    UNION ALL
    SELECT 'patient_risk_scores', 'beneficiary_id',
        MAP {'beneficiary_id': list(beneficiary_id), 'risk_tier': list(risk_tier)}
    FROM patient_risk_scores
    UNION ALL
    SELECT 'high_cost_conditions', 'diagnosis_code',
        MAP {'diagnosis_code': list(diagnosis_code), 'is_high_cost': list(is_high_cost::VARCHAR)}
    FROM high_cost_conditions
    UNION ALL
    SELECT 'diagnosis_category_summary', 'ccsr_category',
        MAP {'ccsr_category': list(ccsr_category)}
    FROM diagnosis_category_summary
    UNION ALL
    SELECT 'risk_tier_cohorts', 'cohort_id',
        MAP {'cohort_id': list(cohort_id), 'risk_tier': list(risk_tier)}
    FROM risk_tier_cohorts
    UNION ALL
    SELECT 'revenue_leakage_flags', 'claim_pk',
        MAP {'claim_pk': list(claim_pk), 'leakage_reason': list(leakage_reason)}
    FROM revenue_leakage_flags
) AS tested (dataset, key_column, cells)
