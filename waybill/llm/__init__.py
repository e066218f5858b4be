"""Operators for building text corpora at scale.

Language identification, quality filtering, exact and near-duplicate removal,
licence detection, tokenised output, sequence packing, nearest-neighbour
search and language-model scoring. Each module holds one operator: a general
function over DataFrames, and a thin ``run_*`` query over the ``documents`` or
``embeddings`` table. Nothing else in the library imports this package.
"""
