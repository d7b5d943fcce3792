"""Column expressions: text features, revision time parsing and similarity."""

from chronolink.functions.dates import (
    millis_to_date,
    revision_calendar,
    revision_instant,
    timestamp_to_millis,
    utc_date,
    utc_year,
)
from chronolink.functions.similarity import (
    composite_similarity,
    cosine_similarity,
    link_jaccard,
    set_jaccard,
)
from chronolink.functions.text import (
    clean_text,
    english_stop_words,
    extract_links,
    remove_stopwords,
    term_counts,
    tokenize,
)

__all__ = [
    "clean_text",
    "composite_similarity",
    "cosine_similarity",
    "english_stop_words",
    "extract_links",
    "link_jaccard",
    "millis_to_date",
    "remove_stopwords",
    "revision_calendar",
    "revision_instant",
    "set_jaccard",
    "term_counts",
    "timestamp_to_millis",
    "tokenize",
    "utc_date",
    "utc_year",
]
