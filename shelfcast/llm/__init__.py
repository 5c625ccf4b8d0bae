"""Text preprocessing for LLM training: deduplicate, filter, mix, format and tokenise.

A documents table has an integer ``doc_id`` column and a ``text`` column. Both are nullable, and
neither has to be unique. Operators that add columns overwrite existing columns of the same name and
preserve the rest. Nothing else in Shelfcast depends on this package.
"""
