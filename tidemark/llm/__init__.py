"""Operators for preparing language-model training data, all on Spark DataFrames.

| module | what it does |
| --- | --- |
| `byte_bpe` | encode text to token ids and decode them again |
| `quality` | learn and apply a document quality score |
| `token_counts` | exact histogram of document lengths and what each context limit keeps |
| `vector_search` | nearest neighbours by learned partitions |
| `packing` | pack documents into training sequences of equal cost |
| `vector_dedup` | near-duplicate vectors by spherical-cap filters |
| `secret_scan` | credentials in text, by pattern and by compression novelty |
| `line_dedup` | remove lines that many sites repeat |
| `preferences` | format chosen and rejected conversations for preference training |
| `simhash` | near-duplicate documents by fingerprint distance |

`queries` applies each of them to a folder of tables.
"""
