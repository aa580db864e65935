SELECT DISTINCT ON (icd9_code) *, 1 AS mapping_rank, true AS is_preferred_mapping
FROM usable_translations
ORDER BY icd9_code, approximate, combination, scenario, choice_list, icd10_code
