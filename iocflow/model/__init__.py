"""The severity classifier: features, a class-weighted random forest, training and scoring."""
