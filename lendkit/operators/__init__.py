"""DataFrame operators: de-duplication, counting, evaluation, features, models, vectors."""
