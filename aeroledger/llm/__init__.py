"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

All operators handle edge cases consistently:

- Empty input produces an empty result with the usual schema.
- Null text is treated as an empty string, and text is never truncated, regardless of length.
- An output column overwrites an input column of the same name. All other input columns are preserved, whatever their names.
- Ids may be null or duplicated. Each operator documents how it handles them.
"""
