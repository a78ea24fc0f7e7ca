"""Operations that prepare text corpora for training: scoring, matching, deduplication and mixing."""
