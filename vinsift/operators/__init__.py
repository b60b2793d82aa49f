"""DataFrame operators: validation, label cleaning, profiles, features, folds,
model selection, boosting and request scoring."""
