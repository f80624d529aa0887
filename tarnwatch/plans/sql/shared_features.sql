-- The core features that are computed alike for training and for scoring.
sample_year - 1991 AS years_since_1991, (floor(sample_year / 10) * 10)::INT AS decade,
(decade = 1990)::INT AS is_1990s, (decade = 2000)::INT AS is_2000s,
(decade = 2010)::INT AS is_2010s, abs(ph - 7) AS ph_deviation_from_7
