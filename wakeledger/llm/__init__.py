"""Text corpus preprocessing for language-model training.

Operators take and return DataFrames. Unless documented otherwise, the input has the columns
``doc_id`` (an integer) and ``text``, and these conventions apply:

* Null text is treated as an empty string, and text is never truncated.
* A word is a sequence of characters other than ASCII whitespace.
* Empty input produces empty output.
* Extra columns never affect the result, regardless of their names. Where they are passed through,
  an output column replaces any input column with the same name.

Nothing else in the library depends on this package.
"""
