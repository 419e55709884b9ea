"""Operators that prepare text corpora for language-model training: scanning
for secrets and personal data, scoring, deduplication, extraction, mixing and
packing. Each module holds one operator and the job that runs it over a folder
of tables; nothing outside this package depends on it."""
