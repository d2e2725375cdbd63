"""Corpus table definitions and schemas."""

from nextreel.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")
BENCHMARK = Table("benchmark", "item_id BIGINT, text STRING")
