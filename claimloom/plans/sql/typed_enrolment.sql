-- Every raw enrolment record with its typed columns.
SELECT
    md5(coalesce(desynpuf_id, '')) AS beneficiary_pk,
    desynpuf_id AS beneficiary_id,
    CASE WHEN regexp_full_match(bene_birth_dt, '[0-9]{8}') AND bene_birth_dt >= '0001'
        THEN try_strptime(bene_birth_dt, '%Y%m%d')::DATE END AS birth_date,
    CASE WHEN regexp_full_match(bene_death_dt, '[0-9]{8}') AND bene_death_dt >= '0001'
        THEN try_strptime(bene_death_dt, '%Y%m%d')::DATE END AS death_date,
    bene_sex_ident_cd AS sex_code,
    bene_race_cd AS race_code,
    bene_esrd_ind AS esrd_indicator,
    *,
    list_transform(
        [bene_death_dt, bene_birth_dt, bene_sex_ident_cd, bene_race_cd, bene_esrd_ind,
            sp_state_code, bene_county_cd],
        lambda cell: coalesce('+' || cell, '')
    ) AS version
FROM beneficiary_summary
