"""Operations for preparing language-model training corpora, each one Spark job over whole tables."""
