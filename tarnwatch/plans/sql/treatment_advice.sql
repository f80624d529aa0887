WITH causes AS (
    SELECT sample_id, wqi,
        concat_ws(',', if(ph < 6, 'acidic_ph', NULL), if(ph > 9, 'alkaline_ph', NULL),
            if(dissolved_oxygen < 4, 'low_oxygen', NULL), if(temperature > 25, 'warm_water', NULL),
            if(turbidity >= 10, 'high_turbidity', NULL), if(nitrate > 10, 'high_nitrate', NULL),
            if(conductance > 800, 'high_minerals', NULL)) AS listed
    FROM (${scored_samples})
    WHERE wqi < 70
)
SELECT sample_id, wqi, if(wqi >= 50, 'MARGINAL', 'UNSAFE') AS verdict,
    string_split(if(listed = '', 'general', listed), ',') AS advice
FROM causes
