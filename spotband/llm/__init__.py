"""Text corpus preparation for language-model training: cleaning, scoring, encoding and packaging.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are never truncated. A task holds a few megabytes of text, or one document, at a time.
- An operator that adds columns returns every input row, including duplicates and null IDs. All other
  columns pass through, or only those listed in ``keep``; a new column replaces one of the same name.
- An empty input produces an empty result with the usual schema.
"""
