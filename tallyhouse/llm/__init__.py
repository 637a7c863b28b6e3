"""Operations on text corpora, embeddings and chat logs for preparing
language-model training data. Each module holds one operator; ``queries`` runs
them over a folder of Parquet tables."""
