SELECT *
FROM (
    SELECT DISTINCT ON (diagnosis_code) *
    FROM hcc_crosswalk
    WHERE regexp_full_match(diagnosis_code, '[A-Z0-9.]{3,8}')
    ORDER BY ALL NULLS LAST
) AS kept (icd10_code, icd10_description, cms_hcc_esrd_v21, cms_hcc_esrd_v24, cms_hcc_v22,
    cms_hcc_v24, cms_hcc_v28, rxhcc_v05, rxhcc_v08)
