"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

| Module | Purpose |
| --- | --- |
| `html_text` | main text extraction from web pages |
| `url_filter` | URL filtering rules, and trust and distrust propagation over the host graph |
| `quality_rules` | rule-based quality checks for documents and their source hosts |
| `toxicity` | a toxicity classifier trained not to flag neutral mentions of identity groups |
| `jaccard_join` | near-duplicate document clustering |
| `suffix_dedup` | deduplication of repeated passages |
| `decontamination` | benchmark contamination detection |
| `language_model` | n-gram language model scoring |
| `piece_sampling` | SentencePiece segmentation sampling and decoding |
| `sharding` | balanced sharding that co-locates linked documents |
| `jobs` | jobs that run each module on a directory of tables |

Documents have an integer `doc_id` column and a `text` column. Both are nullable and duplicate rows are allowed.
Operators read only the columns they reference, so additional columns may have any name.
"""
