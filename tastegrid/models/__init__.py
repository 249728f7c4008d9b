"""Rating predictors. An estimator's ``fit`` returns a model whose ``transform`` adds a ``prediction`` column."""
