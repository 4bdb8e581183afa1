"""Operations for preparing language-model training data: search, deduplication, filtering, scoring, encoding."""
