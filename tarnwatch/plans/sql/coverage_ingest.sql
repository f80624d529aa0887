SELECT survey_id, zip_code, state_code, status, actual_wqi, predicted_wqi, classification,
    dissolved_oxygen
FROM (${flat_coverage})
