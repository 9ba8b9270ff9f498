-- One row per deployed model and term.
SELECT * EXCLUDE (termes), unnest(termes, recursive := true) FROM served_models
