"""Models trained on the bank's tables. Each job saves its model so new data can be scored without retraining."""
