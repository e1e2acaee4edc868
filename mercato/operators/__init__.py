"""DataFrame operators for series preparation, forecasting, text labelling,
training-set sampling, evaluation and classification."""
