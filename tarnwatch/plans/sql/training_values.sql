-- The training table's five parameters in long form, gaps included.
FROM (${training_table_core})
UNPIVOT INCLUDE NULLS (
    measured FOR parameter IN (ph, dissolved_oxygen, temperature, nitrate, conductance)
)
