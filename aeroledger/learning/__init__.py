"""Models that impute missing values or flag errors in the data. All results are deterministic."""
