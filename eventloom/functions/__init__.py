"""Column functions: text decoding, keys, strict JSON and normalisation."""
