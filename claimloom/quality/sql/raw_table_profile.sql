WITH cells AS (
    SELECT 'beneficiary_summary' AS table_name, column_name, value
    FROM beneficiary_summary UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'claims_inpatient', column_name, value
    FROM claims_inpatient UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'claims_outpatient', column_name, value
    FROM claims_outpatient UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'claims_carrier', column_name, value
    FROM claims_carrier UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    coalesce(sum(copies), 0)::BIGINT AS total_rows,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    sum(if(trim(value, ' ') = '', copies, 0))::BIGINT AS blank_rows,
    count(value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (trim(value, ' ') <> '') AS top_value,
    max(if(trim(value, ' ') <> '', copies, 0)) AS top_value_rows
FROM (SELECT DISTINCT table_name, column_name FROM information_schema.columns)
LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (table_name, column_name)
WHERE table_name IN (
    'beneficiary_summary', 'claims_inpatient', 'claims_outpatient', 'claims_carrier'
)
GROUP BY ALL
