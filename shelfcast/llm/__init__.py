"""Text preprocessing for LLM training: archives, filtering, deduplication and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless stated
otherwise:

* Null text is treated as an empty string, and texts are never truncated.
* Every input row produces its own result, so duplicate rows produce identical results.
* Empty input produces an empty result with the usual schema.
* Additional columns may have any name. When an operator passes them through, a result column
  overwrites any input column of the same name.
"""
