"""Jobs composed from the operators: cleaning, features, models, reports."""
