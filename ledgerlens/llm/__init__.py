"""Preparing text for language-model training: quality, duplicates, benchmark
leaks, language, chat formatting, tokenizers, token files and sharding."""
