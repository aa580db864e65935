SELECT
    dataset, column_name,
    len(entries) AS rows_checked,
    len([value FOR value IN entries IF value IS NULL]) AS failures
FROM tested_values
