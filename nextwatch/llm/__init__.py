"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame-in, DataFrame-out functions:
``chat`` formatting, source ``mixing``, ``bpe`` encoding, ``neardup`` detection,
``forest`` nearest neighbours, ``language`` identification, ``unigram`` token
counts, ``quality`` and ``toxicity`` classification, exact ``innertopk``
search, ``merkle`` manifests, ``hardneg`` mining and ``pagetext`` extraction.  ``jobs`` applies them to a folder of tables.  Nothing outside this
subpackage imports it.
"""
