"""DataFrame operators: cleaning, matching, similarity join, panel, training inputs, models, search, evaluation."""
