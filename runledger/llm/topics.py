"""Derive token counts and coarse topics for documents that lack them, using only SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from runledger.functions.sql import literal, literals
from runledger.llm.documents import TEXT, nest_document, unnest_document

GENERAL = "general"

# English keywords for each topic.
TOPIC_KEYWORDS = {
    "commerce": ("price", "shipping", "discount", "checkout", "invoice", "customers"),
    "health": ("patients", "symptoms", "treatment", "disease", "diagnosis", "clinical"),
    "law": ("license", "licensed", "copyright", "rights", "court", "liability"),
    "science": (
        "experiment",
        "hypothesis",
        "theorem",
        "equation",
        "molecule",
        "researchers",
    ),
    "software": ("function", "server", "compiler", "database", "token", "install"),
}


def with_topics(
    docs: DataFrame, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> DataFrame:
    """Add ``n_tokens``, the number of whitespace-delimited words, and ``topic``.

    The topic with the most distinct keyword matches (lowercase or capitalised) is chosen, with
    ties broken alphabetically. Null texts and texts with no matches are labelled ``general``.
    """

    def build_keyword_array(words: Sequence[str]) -> str:
        return f"array({literals(form for word in words for form in (word, word.capitalize()))})"

    all_keywords = build_keyword_array(
        [word for words in keywords.values() for word in words]
    )
    tokenized = nest_document(
        docs, f"split({TEXT}, {literal(r'\s+')}) AS words"
    ).selectExpr(
        "doc",
        "bigint(size(words) - int(words[0] = '')"
        " - int(size(words) > 1 AND element_at(words, -1) = '')) AS n_tokens",
        f"array_intersect(words, {all_keywords}) AS hits",
    )
    topic_ranks = ", ".join(
        f"struct(-size(array_intersect(hits, {build_keyword_array(words)})) AS rank, {literal(topic)} AS name)"
        for topic, words in keywords.items()
    )
    topic = (
        f"if(size(hits) = 0, {literal(GENERAL)}, array_min(array({topic_ranks})).name)"
    )
    return unnest_document(tokenized, n_tokens="n_tokens", topic=topic)
