"""Neural network regressors, which MLlib does not provide, trained and scored as Spark jobs."""
