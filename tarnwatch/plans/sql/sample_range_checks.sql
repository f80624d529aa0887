WITH listed AS (
    SELECT *, [ph, dissolved_oxygen, temperature, turbidity, nitrate, conductance] AS v,
        ['ph', 'dissolved_oxygen', 'temperature', 'turbidity', 'nitrate', 'conductance'] AS names
    FROM (${scored_samples})
)
SELECT sample_id,
    [names[i] FOR i IN range(1, 7)
        IF v[i] < [0, 0, -5, 0, 0, 0][i] OR v[i] > [14, 20, 45, 1000, 100, 5000][i]
    ] AS collection_failures,
    [names[i] FOR i IN range(1, 7)
        IF v[i] < [0, 0, -5, 0, 0, 0][i] OR v[i] > [14, 15, 40, 100, 50, 3000][i]
    ] AS training_failures,
    [names[i] FOR i IN range(1, 7)
        IF v[i] < [0, 0, -2, NULL, 0, 0][i] OR v[i] > [14, 15, 40, NULL, 50, 5000][i]
    ] AS inference_failures,
    [names[i] FOR i IN range(1, 7)
        IF v[i] < [0, 0, -5, 0, 0, 0][i] OR v[i] > [14, NULL, 50, NULL, NULL, NULL][i]
    ] AS index_warnings,
    coalesce(conductance > 5000, false) AS is_marine,
    coalesce(nitrate > 44.3, false) AS suspect_nitrate_unit
FROM listed
