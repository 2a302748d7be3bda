"""Operators that turn raw text into training data for language models.

Each module holds one operator on DataFrames: `exact_dedup`, `repeats` (repeated passages),
`html_text`, `quality`, `language`, `packing`, `bpe`, `licenses`, `simhash` and `warc`.
`queries` applies them to whole tables with production settings.
"""
