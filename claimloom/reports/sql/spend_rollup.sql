SELECT
    (3 - bit_count(grouping(service_year, claim_type, ccsr_category)))::INTEGER AS detail_level,
    service_year, claim_type, ccsr_category,
    count(*) AS diagnosis_rows,
    count(DISTINCT claim_pk) AS claims,
    count(DISTINCT beneficiary_id) AS beneficiaries,
    sum(cost) AS total_allocated_cost
FROM (SELECT *, year(claim_thru_date)::INTEGER AS service_year FROM diagnosis_facts)
GROUP BY ROLLUP (service_year, claim_type, ccsr_category)
HAVING count(*) > 0
