"""Text corpus preparation for language model training: clean, deduplicate, mix, tokenize and pack.

The rest of the library does not depend on this package.
"""
