"""Masking personal identifiers, and the words that would let a reader infer them again.

The protected entities are the identifiers in the corpus. An entity e carries the information
-log p(e). A term t gives away log p(e|t) - log p(e) of it, their pointwise mutual information; the
ratio of the two is the term's *disclosure* (Sánchez and Batet, "C-sanitized", 2016). It is 1 for a
term that only ever occurs with that entity, and 0 or less for one that says nothing about it. All
probabilities are shares of the documents of the corpus. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    format_string,
    inline,
    left,
    lit,
    log,
    lower,
    octet_length,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from wiretally.functions.columns import named_struct
from wiretally.llm.arrays import (
    to_code_points,
    let,
    code_points_to_text,
    slice_code_points,
)
from wiretally.llm.identifiers import find_identifiers
from wiretally.llm.spans import find_all, replace_spans
from wiretally.llm.tables import side_table, with_lookup_value
from wiretally.storage.scratch import materialize, scratch_scope

_TERM_CHARS = r"\p{L}\p{M}\p{N}"
_TERM_PATTERN = f"[{_TERM_CHARS}]++"
_STEM_LENGTH = 3


def sanitise(
    documents: DataFrame,
    max_disclosure: float = 0.9,
    min_texts: int = 1,
    context: int = 128,
) -> DataFrame:
    """Add the `spans` of `text` that reveal personal data, and the `sanitised` text.

    A span has a `kind`, `start`, `end` and `replacement`. Identifiers come first, as
    `find_identifiers` lists them, and then spans of kind "term" by start. A term is masked
    throughout a document if it reaches `max_disclosure` for an entity of that document, and occurs
    with that entity in at least `min_texts` different texts. If they share two texts or more, their
    distance doesn't matter. If they share only one, the term must lie wholly within `context` code
    points of the entity: a rare name beside an address identifies a person, but one text is no
    evidence against every rare word in it.
    The term is generalised to its first letters if those disclose too little to be masked
    themselves, and removed otherwise.

    Documents without an identifier are left alone. A null text has no spans and stays null. Rows
    are told apart by their text alone, so ids may be null or repeated; every row is returned.
    """
    with scratch_scope(documents.sparkSession) as outside:
        terms = _term_spans(
            documents.select("text"), max_disclosure, min_texts, context
        )
        by_text = terms.groupBy(col("digest").alias("key")).agg(
            sort_array(collect_set("span")).alias("value")
        )
        lookup = outside.run(side_table, by_text, 4 + 6 * size("value"))
    identifiers = transform(
        find_identifiers(col("text")),
        lambda found: _make_span(
            found["kind"], found, format_string("[%S]", found["kind"])
        ),
    )
    masked = replace_spans(
        col("text"), col("spans"), lambda span, _: span["replacement"]
    )
    return (
        with_lookup_value(documents, "spans", _text_digest(), lookup)
        .withColumn("spans", concat(identifiers, coalesce("spans", array())))
        .withColumn("sanitised", masked)
    )


def _term_spans(
    texts: DataFrame, max_disclosure: float, min_texts: int, context: int
) -> DataFrame:
    """The `digest` of a text and a `span` in it, for every term to be masked."""
    mentions = _entity_mentions(texts, context)
    together = _count_co_occurrences(texts, mentions, min_texts)
    revealing = _find_disclosing_terms(texts, together, max_disclosure)
    # The empty replacement sorts first: a term is removed if any of its entities demands that.
    replacements = (
        _filter_texts_by_digest(texts, mentions)
        .select("digest", _explode_terms())
        .join(
            side_table(revealing, _row_size_in_longs("entity", "term", "replacement")),
            "term",
        )
        .join(mentions, ["digest", "entity"], "left_semi")
        .groupBy("digest", "term")
        .agg(F.min("replacement").alias("replacement"))
    )
    masked = side_table(
        replacements, _row_size_in_longs("digest", "term", "replacement")
    )
    span = _make_span(lit("term"), struct("start", "end"), col("replacement"))
    return (
        _filter_texts_by_digest(texts, masked)
        .select(
            "digest",
            inline(
                find_all(
                    _mask_identifiers(find_identifiers(col("text"))), _TERM_PATTERN
                )
            ),
        )
        .withColumn("term", lower("value"))
        .join(masked, ["digest", "term"])
        .select("digest", span.alias("span"))
    )


def _entity_mentions(texts: DataFrame, context: int) -> DataFrame:
    """For each distinct text and `entity` in it, the text's `copies` and the `terms` nearby."""

    def with_terms(found: Column, padded: Column) -> Column:
        # With one more code point on either side, whatever touches an edge isn't wholly near.
        length = found["end"] - found["start"] + 2 * (context + 1)
        nearby = code_points_to_text(slice_code_points(padded, found["start"], length))
        words = split(nearby, f"[^{_TERM_CHARS}]+")
        inner = let(words, lambda each: F.slice(each, 2, size(each) - 2))
        return found.withField("terms", _distinct_terms(inner))

    def in_context(identifiers: Column) -> Column:
        margin = lit(" " * (context + 1))
        padded = to_code_points(concat(margin, _mask_identifiers(identifiers), margin))
        each = let(
            padded,
            lambda points: transform(identifiers, lambda i: with_terms(i, points)),
        )
        return when(size(identifiers) > 0, each)

    return materialize(
        texts.withColumn("digest", _text_digest())
        .select("digest", inline(let(find_identifiers(col("text")), in_context)))
        .groupBy("digest", "entity", "start", "terms")
        .count()
        .groupBy("digest", "entity")
        .agg(
            array_distinct(flatten(collect_list("terms"))).alias("terms"),
            F.max("count").alias("copies"),
        )
    )


def _count_co_occurrences(
    texts: DataFrame, mentions: DataFrame, min_texts: int
) -> DataFrame:
    """For each `entity` and `term`, the documents with the entity and those with both.

    A pair that recurs in distinct texts counts at any distance, and any other only if it is close.
    """
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), (count("*") > 1).alias("recurs")
    )
    near = materialize(mentions.join(materialize(entities), "entity"))
    recurring = near.filter("recurs").drop("terms")
    words = regexp_extract_all(
        _mask_identifiers(find_identifiers(col("text"))), lit(_TERM_PATTERN), 0
    )
    all_terms = materialize(
        _filter_texts_by_digest(texts, recurring)
        .select("digest", _distinct_terms(words).alias("terms"))
        .dropDuplicates(["digest"])
    )
    pair = "entity", "with_entity", "term"

    def counted(rows: DataFrame, least: int) -> DataFrame:
        return (
            rows.withColumn("term", explode("terms"))
            .groupBy(*pair)
            .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
            .filter(col("texts") >= least)
        )

    anywhere = counted(recurring.join(all_terms, "digest"), max(min_texts, 2))
    both = anywhere.union(counted(near, min_texts))
    return materialize(both.groupBy(*pair).agg(F.max("with_both").alias("with_both")))


def _find_disclosing_terms(
    texts: DataFrame, together: DataFrame, max_disclosure: float
) -> DataFrame:
    """`entity`, `term` and `replacement` for the pairs that disclose too much."""
    corpus = texts.count()

    def reveals(with_both: Column, with_term: Column) -> Column:
        information = log(corpus / col("with_entity"))
        mutual = log(with_both / with_term) + information
        return (information > 0) & (mutual >= max_disclosure * information)

    stem = left(col("term"), lit(_STEM_LENGTH))
    counted = (
        texts.select(_explode_terms())
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    vocabulary = materialize(counted).withColumn("stem", stem)
    # A stem is in at least as many documents as its commonest term, and can't meet an entity in
    # more documents than the entity has, so this can only overstate what the stem discloses.
    stems = materialize(
        vocabulary.groupBy("stem").agg(F.max("with_term").alias("with_stem"))
    )
    stem_reveals = reveals(col("with_entity"), col("with_stem"))
    replacement = when(stem_reveals, "").otherwise(concat("stem", lit("*")))
    return (
        together.join(vocabulary, "term")
        .filter(reveals(col("with_both"), col("with_term")))
        .join(stems, "stem")
        .select("entity", "term", replacement.alias("replacement"))
    )


def _filter_texts_by_digest(texts: DataFrame, table: DataFrame) -> DataFrame:
    """The `texts` whose `digest` occurs in `table`."""
    digests = side_table(table.select("digest").distinct(), 5)
    return texts.withColumn("digest", _text_digest()).join(digests, "digest")


def _explode_terms() -> Column:
    return explode(
        _distinct_terms(regexp_extract_all("text", lit(_TERM_PATTERN), 0))
    ).alias("term")


def _distinct_terms(words: Column) -> Column:
    return array_distinct(transform(words, lambda word: lower(word)))


def _mask_identifiers(identifiers: Column) -> Column:
    """The text with spaces for its `identifiers`, whose parts are no terms."""
    return replace_spans(
        col("text"), identifiers, lambda _, length: repeat(lit(" "), length)
    )


def _row_size_in_longs(*columns: str) -> Column:
    """How many 64-bit values a row of these strings is worth."""
    return sum(2 + octet_length(column) / 8 for column in columns)


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _make_span(kind: Column, place: Column, replacement: Column) -> Column:
    return named_struct(
        kind=kind, start=place["start"], end=place["end"], replacement=replacement
    )
