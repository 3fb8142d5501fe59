"""Operators that turn a web crawl into training data for language models.

The input tables are `documents` (`doc_id`, `text`), `pages` (`page_id`, `url`, `html`), `embeddings` (`vec_id`,
`embedding`), `benchmark` (`item_id`, `text`) and `labels` (`doc_id`, `quality`, `toxic`). Spark handles partitioning,
shuffles and joins; within each task, NumPy and Arrow process text in batches of a few megabytes.
"""
