"""Table definitions and schemas for a text corpus."""

from linkflow.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id long, text string, lang string, source string, n_chars long",
    costly_rows=True,
    unique_key=("doc_id",),
)
LABELS = Table("labels", "doc_id long, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id long, text string")
PAGES = Table("pages", "page_id long, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id long, embedding array<double>")
CAPTURES = Table("captures", "page_id long, url string, fetched_at timestamp")
URL_LISTS = Table(
    "url_lists",
    "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp",
)
