"""Removing personal data: direct identifiers, and the terms that would give them away once they are masked.

The protected entities are the identifiers found in the corpus. An entity ``e`` carries ``-log p(e)`` of
information, and a term ``t`` discloses ``log(p(t, e) / (p(t) p(e)))`` of that (Sánchez and Batet, 2016). The
probabilities are shares of all documents, ``p(t, e)`` being of those that hold both, however far apart.
A surname that is only ever seen with one phone number discloses all of it; "call" discloses next to nothing.

Everything here is built-in functions. Of a document without identifiers, only the term counts are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from loadloom.functions.binding import bind_once
from loadloom.llm.documents import valid_utf8_text, text_or_empty, with_text
from loadloom.llm.identifiers import (
    IDENTIFIER_TYPES,
    find_identifier_spans,
    empty_spans,
    span,
)
from loadloom.llm.spans import find_gaps, find_match_spans, replace_spans, prefix_scan
from loadloom.operators.joins import lookup_join, salted_join
from loadloom.operators.projection import make_unique_column_name, with_column_once
from loadloom.sources.scratch import materialize

TERM_PATTERN = r"[a-z\p{L}\p{M}\p{N}]++"
GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class DisclosureConfig:
    """When a term counts as giving an entity away.

    Every text that holds both is evidence, and there must be ``min_texts`` different ones. One is enough by default,
    as most people are named only once. But one text cannot tell a name from any other rare word in it, so then the
    term must stand within ``context_terms`` of the entity. From a share ``generalise_from`` of the entity's
    information the term is replaced by its broad class, and from ``remove_from`` not even that is left.
    """

    context_terms: int = 5
    min_texts: int = 1
    generalise_from: float = 0.9
    remove_from: float = 0.99


def _extract_terms(text: Column) -> Column:
    return transform(regexp_extract_all(text, lit(TERM_PATTERN), 0), lower)


def _identifier_gaps() -> Column:
    """The stretches of a row's text between its identifiers."""
    return find_gaps(valid_utf8_text("row.text"), col("spans"))


def _explode_distinct_terms(holders: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` of a row for each different ``term`` outside its identifiers."""
    terms = _extract_terms(array_join(_identifier_gaps()["value"], " "))
    return holders.select(*columns, explode_outer(array_distinct(terms)).alias("term"))


def _extract_mentions(holders: DataFrame, context_terms: int) -> DataFrame:
    """For every identifier: its row, a hash of the row's text, its ``entity``, and the ``terms`` on either side."""
    steps = F.slice(
        sequence(lit(-context_terms), lit(context_terms)), 1, 2 * context_terms
    )

    def mentions_between(gaps: Column) -> Column:
        terms_before = prefix_scan(
            transform("spans", lambda _, at: F.size(gaps[at])),
            lambda size, before: size + before,
        )

        def mentions_among(terms: Column) -> Column:
            def mention(identifier: Column, at: Column) -> Column:
                near = array_compact(
                    transform(steps, lambda step: get(terms, (at + step).cast("int")))
                )
                entity = unhex(
                    md5(concat_ws(":", identifier["kind"], identifier["value"]))
                )
                return struct(
                    entity.alias("entity"), array_distinct(near).alias("terms")
                )

            return zip_with("spans", terms_before, mention)

        return bind_once(flatten(gaps), mentions_among)

    mentions = bind_once(
        transform(_identifier_gaps(), lambda gap: _extract_terms(gap["value"])),
        mentions_between,
    )
    return holders.select("row_no", "text_hash", inline_outer(mentions))


def _max_document_frequency(texts: str, n_texts: int, share: float) -> Column:
    """In how many documents a term can be and still disclose ``share`` of an entity that it meets in ``texts`` at most.

    At best the entity is in just those texts, and the term in all their ``copies``. One more allows for rounding.
    """
    return col(texts) * F.pow(n_texts / col(texts), 1 - share) + col("copies") + 1


def _count_context_cooccurrences(mentions: DataFrame, min_texts: int) -> DataFrame:
    """In how many texts (``with_both``) and further ``copies`` of them a ``term`` stands near an ``entity``."""
    texts = count_distinct("text_hash")
    return (
        mentions.select("row_no", "text_hash", "entity", explode("terms").alias("term"))
        .distinct()
        .groupBy("entity", "term")
        .agg(texts.alias("with_both"), (count("*") - texts).alias("copies"))
        .filter(col("with_both") >= min_texts)
    )


def _count_document_cooccurrences(
    held: DataFrame, terms: DataFrame, holdings: DataFrame, min_texts: int
) -> DataFrame:
    """The counts of :func:`_near_pairs` at any distance, for the ``terms`` within an entity's ``most_documents``."""
    return (
        lookup_join(
            held, terms.select("term", "with_term"), ["term"], spread_by="row_no"
        )
        .transform(lookup_join, holdings.drop("copies"), ["row_no"], spread_by="term")
        .filter(col("with_term") <= col("most_documents"))
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(count("*").alias("with_both"), F.sum("copies").alias("copies"))
        .filter(col("with_both") >= min_texts)
    )


def _find_disclosing_terms(
    docs: DataFrame,
    holders: DataFrame,
    mentions: DataFrame,
    disclosure: DisclosureConfig,
) -> DataFrame:
    """Each ``term`` that gives an ``entity`` away, and the share of the entity's information as ``disclosed``.

    Copies of a text that holds the entity are no further evidence, and count once. Entities that are in exactly the
    same texts meet the same terms in the same rows, so one of them stands for all where distance does not matter.
    A pair that is also near comes twice; the larger share is that of the whole texts.
    """
    n_texts = (
        docs.count()
        - mentions.agg(count_distinct("row_no") - count_distinct("text_hash")).first()[
            0
        ]
    )
    share = disclosure.generalise_from
    several = max(2, disclosure.min_texts)
    copies = F.sum("copies").alias("copies")
    holdings = materialize(
        mentions.groupBy("entity", "text_hash").agg(
            F.min("row_no").alias("row_no"),
            (count_distinct("row_no") - 1).alias("copies"),
        )
    )
    text_set = struct(bit_xor("text_hash"), bit_xor(xxhash64("text_hash"))).alias(
        "text_set"
    )
    entities = materialize(
        holdings.groupBy("entity").agg(
            count("*").alias("with_entity"), copies, text_set
        )
    )
    recurring = (
        entities.filter(col("with_entity") >= several)
        .groupBy("text_set", "with_entity", "copies")
        .agg(F.min("entity").alias("entity"))
        .select(
            "entity",
            "with_entity",
            _max_document_frequency("with_entity", n_texts, share).alias(
                "most_documents"
            ),
        )
    )
    holdings = materialize(
        lookup_join(
            holdings.drop("text_hash"), recurring, ["entity"], spread_by="row_no"
        )
    )
    searched = lookup_join(
        holders, holdings.select("row_no", "copies").distinct(), ["row_no"]
    )
    held = _explode_distinct_terms(searched, "row_no", "copies")
    repeated = materialize(
        held.groupBy("term")
        .agg(count("*").alias("texts"), copies)
        .filter(col("texts") >= several)
    )
    near = materialize(_count_context_cooccurrences(mentions, disclosure.min_texts))

    terms = docs.select(
        explode_outer(array_distinct(_extract_terms(text_or_empty()))).alias("term")
    )
    terms = terms.groupBy("term").agg(count("*").alias("with_term"))
    wanted = near.select("term").union(repeated.select("term")).distinct()
    # A term that touches an identifier stands alone only once that is masked, so the corpus may not have counted it.
    terms = materialize(wanted.join(terms, "term", "left").fillna(0, "with_term"))
    rare_enough = repeated.join(terms, "term").filter(
        col("with_term") <= _max_document_frequency("texts", n_texts, share)
    )

    near = materialize(
        salted_join(
            near, entities.select("entity", "with_entity"), ["entity"], spread_by="term"
        )
    )
    counts = salted_join(near, terms, ["term"], spread_by="entity")
    counts = counts.unionByName(
        _count_document_cooccurrences(held, rare_enough, holdings, several)
    )
    information = log(n_texts / col("with_entity"))
    shared = information + log(
        col("with_both") / greatest(col("with_term") - col("copies"), "with_both")
    )
    disclosures = counts.select(
        "entity", "term", try_divide(shared, information).alias("disclosed")
    )
    return disclosures.filter(col("disclosed") >= share)


def _find_term_spans(
    holders: DataFrame, mentions: DataFrame, revealing: DataFrame, remove_from: float
) -> DataFrame:
    """``row_no`` and the ``term_spans`` of all occurrences of terms that reveal an entity which that row holds."""
    flagged = materialize(
        lookup_join(
            _explode_distinct_terms(holders, "row_no"),
            revealing.select("term").distinct(),
            ["term"],
            spread_by="row_no",
        )
        .distinct()
        .transform(lookup_join, revealing, ["term"], spread_by="row_no")
        .join(mentions, ["row_no", "entity"], "left_semi")
        .groupBy("row_no", "term")
        .agg(
            when(F.max("disclosed") >= remove_from, REMOVED)
            .otherwise(GENERALISED)
            .alias("kind")
        )
    )
    occurrences = (
        lookup_join(holders, flagged.select("row_no").distinct(), ["row_no"])
        .select("row_no", inline_outer(_identifier_gaps()).alias("offset", "gap"))
        .select(
            "row_no", "offset", inline_outer(find_match_spans(col("gap"), TERM_PATTERN))
        )
        .withColumn("term", lower("value"))
    )
    start = col("offset") + col("start")
    end = col("offset") + col("end")
    spans = collect_list(
        span(start, len(IDENTIFIER_TYPES), end, col("kind"), col("value"))
    )
    return (
        lookup_join(occurrences, flagged, ["row_no", "term"])
        .groupBy("row_no")
        .agg(spans.alias("term_spans"))
    )


def _rows_with_spans(docs: DataFrame, disclosure: DisclosureConfig) -> DataFrame:
    """Each document as a struct ``row``, and its sorted ``spans`` of personal data."""
    rows = docs.select(struct("*").alias("row"), "text")
    rows = with_column_once(rows, "spans", find_identifier_spans(text_or_empty())).drop(
        "text"
    )
    numbering = {
        "row_no": monotonically_increasing_id(),
        "text_hash": xxhash64("row.text"),
    }
    holders = materialize(rows.filter(F.size("spans") > 0).withColumns(numbering))
    mentions = materialize(_extract_mentions(holders, disclosure.context_terms))
    revealing = materialize(_find_disclosing_terms(docs, holders, mentions, disclosure))
    term_spans = _find_term_spans(holders, mentions, revealing, disclosure.remove_from)
    all_spans = sort_array(concat("spans", coalesce("term_spans", empty_spans())))
    marked = lookup_join(holders, term_spans, ["row_no"], how="left").select(
        "row", all_spans
    )
    return rows.filter(F.size("spans") == 0).union(marked)


def find_personal_data(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """``doc_id`` and the sorted ``spans`` of personal data of every row.

    A span has a ``start`` and an ``end`` in code points, a ``value`` and a ``kind``: that of an identifier, or
    :data:`GENERALISED` or :data:`REMOVED` for a term. A term is marked wherever it occurs in a document that holds
    an entity it reveals, and never inside an identifier, so a document without identifiers has no spans; nor has a
    null or empty one. Repeated rows and rows without an id count as documents, and each gets its result.
    An entity that is in every document carries no information, and nothing reveals it. Spans that start
    together are ordered by kind. Texts of any length are searched whole. Other columns are ignored;
    no rows give no rows.
    """
    return _rows_with_spans(docs.select("doc_id", "text"), disclosure).select(
        "row.doc_id", "spans"
    )


def placeholder(found: Column) -> Column:
    """What stands in for a span: the kind of an identifier, the broad class of a generalised term, or a bare mark."""
    value = found["value"]
    broad_class = (
        when(value.rlike(r"^\p{N}+$"), "number")
        .when(value.rlike(r"\p{N}"), "code")
        .when(value.rlike(r"^\p{Lu}"), "name")
        .otherwise("word")
    )
    label = when(found["kind"] == GENERALISED, broad_class).otherwise(found["kind"])
    return concat(lit("["), upper(label), lit("]"))


def sanitise(
    docs: DataFrame, disclosure: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """All rows and columns, with a :func:`placeholder` in ``text`` for each span of :func:`find_personal_data`."""
    name = make_unique_column_name("sanitised", docs)
    sanitised = replace_spans(
        valid_utf8_text("row.text"), col("spans"), placeholder
    ).alias(name)
    rows = (
        _rows_with_spans(docs, disclosure)
        .select("row", sanitised)
        .select("row.*", name)
    )
    return with_text(rows, col(name)).drop(name)
