"""Spark ML tree ensembles: preprocessing, training, tuning, persistence, serving, explainability."""
