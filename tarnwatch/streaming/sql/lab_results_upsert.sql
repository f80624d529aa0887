SELECT result_id, site_id, sample_date, sample_media, characteristic_name, result_value, unit_code,
    loaded_at
FROM lab_results
QUALIFY row_number() OVER (
    PARTITION BY result_id
    ORDER BY loaded_at DESC, result_value DESC NULLS LAST, unit_code DESC NULLS LAST,
        sample_date DESC NULLS LAST, characteristic_name DESC NULLS LAST,
        site_id DESC NULLS LAST, sample_media DESC NULLS LAST
) = 1
