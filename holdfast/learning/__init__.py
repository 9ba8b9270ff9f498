"""Model training in which all the fits of a study share the same passes over the data."""
