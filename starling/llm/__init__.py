"""Operations for building language-model training data from documents, pages,
vectors and conversations. Each module stands alone and takes DataFrames."""
