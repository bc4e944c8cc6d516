"""Training, evaluation and inference for the PM2.5 regressors."""
