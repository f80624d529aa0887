SELECT sample_id, n_params, wqi, wqi_class, is_safe FROM (${scored_samples})
