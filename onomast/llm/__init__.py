"""Operations of a training-data pipeline: filtering, near-duplicate removal, mixing, search and tokenisation."""
