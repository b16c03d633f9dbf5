"""Price models on Spark ML: features, estimators, evaluation and explanation."""
