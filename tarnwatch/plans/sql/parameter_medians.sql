-- Aggregates that give the median of each parameter in a group of measurements.
median(measured_value) FILTER (parameter = 'ph') AS ph,
median(measured_value) FILTER (parameter = 'dissolved_oxygen') AS dissolved_oxygen,
median(measured_value) FILTER (parameter = 'temperature') AS temperature,
median(measured_value) FILTER (parameter = 'turbidity') AS turbidity,
median(measured_value) FILTER (parameter = 'nitrate') AS nitrate,
median(measured_value) FILTER (parameter = 'conductance') AS conductance
