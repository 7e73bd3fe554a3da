"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (``doc_id``, ``text`` and any further
columns): quality rules, a quality classifier, near-duplicate detection, token counts, a URL
filter, repeated passages, toxicity, sequence packing, benchmark decontamination and surrogates
for personal data. ``jobs`` applies them to whole tables.
"""
