"""Operations on text corpora for training language models: nearest
neighbours, benchmark decontamination, near-duplicates, chat formatting,
licence, language and toxicity labels, token counts, byte-level BPE and URL
filters. Nothing outside this package depends on it."""
