"""Small test corpora. All texts are synthetic."""

from tests.llm.plainly import prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bytes block spans row start end shard pool ids cell tile weight shared prefix component_id n_shingles scope x0 "
    "n_words kept score language grade host group digest copies first_id body visited turns is_rejected _words"
).split()

LONG_TEXT = prose("long", 30_000)
# Null, empty, blank, single-character, non-ASCII and very long texts, including two duplicate pairs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é😀\x00 \x1c ß",
    LONG_TEXT,
    prose("twice", 60),
    prose("twice", 60),
    None,
]


def make_documents(spark, texts, lang="aa", source="web"):
    """Create a documents DataFrame from a {doc_id: text} dict or a list of texts."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_labelled_documents(
        spark, [(doc_id, text, lang, source) for doc_id, text in pairs]
    )


def make_labelled_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples."""
    return spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}!' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )
