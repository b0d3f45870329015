"""DataFrame-to-DataFrame operators: cleansing, labels, sequences, features, profiles."""
