"""Data lake maintenance: bronze file compaction and typed, deduplicated silver tables."""
