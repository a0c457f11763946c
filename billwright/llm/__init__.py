"""Text corpus preprocessing for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with an integer
``vec_id`` and an ``embedding``. The operators are:

* :mod:`.language` identifies the language of words and documents.
* :mod:`.quality` scores documents with a trained quality model.
* :mod:`.personal_data` detects and redacts personal data (PII).
* :mod:`.neighbours` finds approximate nearest neighbours.
* :mod:`.mixing` mixes sources according to target weights.
* :mod:`.token_files` writes and reads binary files of token ids.
* :mod:`.byte_pairs` encodes and decodes text with byte-level BPE.
* :mod:`.passages` deduplicates passages that appear in an earlier document.
* :mod:`.jaccard` clusters near-duplicate documents by Jaccard similarity of word shingles.
* :mod:`.near_vectors` clusters near-duplicate vectors by cosine similarity.

:mod:`.jobs` runs each operator on a directory of Parquet tables.
"""
