"""DataFrame -> DataFrame operators: cleaning, features, statistics, sampling, models and evaluation."""
