"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Document tables have an integer ``doc_id`` and a ``text`` column; page tables have ``page_id``, ``url`` and
``html`` columns. Every operator takes DataFrames and returns one. Nothing else in the library imports this package.

* ``url_filter``: allowlist and blocklist filtering with a blocked Bloom filter as a prefilter.
* ``wrappers``: main content extraction by aligning web pages from the same host.
* ``quality_rules``: text statistics and a hashed n-gram likelihood ratio.
* ``line_quality``: a conditional random field over the lines of a document.
* ``simhash`` and ``spot_signatures``: fingerprinting and near-duplicate clustering.
* ``personal_data``: PII detection and redaction for addresses, card numbers and phone numbers.
* ``bpe``: byte-level BPE that encodes each distinct word of a corpus once.
* ``packing`` and ``token_files``: sequence packing and seekable token id files.
* ``queries``: the operators as functions of ``(spark, data_dir)``.
"""
