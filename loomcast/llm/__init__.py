"""Text corpus preparation for language-model training: near-duplicate joins,
repeated-text removal, scoring, mixing, tokenisation and fingerprints."""
