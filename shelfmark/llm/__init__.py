"""Operations of a training-data pipeline over documents, web pages and
embeddings. Nothing else in the library imports this package."""
