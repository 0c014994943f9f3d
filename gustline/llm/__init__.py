"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. A *word* is a sequence of characters
other than ASCII whitespace. Unless an operator documents otherwise:

* null text is treated as an empty string, and texts are never truncated;
* null or duplicate ``doc_id`` values are preserved, and each input row produces one output row;
* empty input produces empty output;
* extra columns pass through unchanged, unless overwritten by an output column of the same name.

``jobs`` applies the operators to the tables in a data directory. The rest of gustline does not depend on this
package.
"""
