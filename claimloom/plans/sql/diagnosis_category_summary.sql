SELECT
    ccsr_category,
    count(*) AS diagnosis_rows,
    count(DISTINCT beneficiary_id) AS beneficiaries,
    count(DISTINCT claim_pk) AS claims,
    sum(cost) AS total_allocated_cost,
    avg(cost) AS avg_allocated_cost,
    count(*) FILTER (has_ccsr_match) AS ccsr_mapped_rows,
    count(*) FILTER (has_hcc_match) AS hcc_mapped_rows
FROM diagnosis_facts
GROUP BY ALL
