"""Recognising licences by the digests of their canonical texts.

Two copies of a licence differ in case, punctuation, layout, list marks, copyright lines and a few spellings.
With those normalised away they are equal, so a hash join of digests finds them without comparing any text.
Besides each entire text, its paragraphs and lines are looked up, which finds a notice inside a longer work.

Everything here is built-in functions. Only digests leave the task that reads a text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    inline_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from loadloom.functions.binding import bind_once
from loadloom.llm.documents import text_or_empty
from loadloom.llm.licence_catalogue import TERMS, build_licence_catalogue
from loadloom.operators.joins import lookup_join

# Spellings that mean the same in a licence, lower-cased and without punctuation, and the form each is given.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9<\[{])|©|\(c\)[ \t]*+[0-9])[^\n]*+"
)
_LIST_MARKER_PATTERN = r"\(?(?:[0-9]{1,2}|[a-z])[.)][ \t]++(?=\p{L})"
_BOILERPLATE_PATTERN = (
    rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"
)
# Any run of other characters than letters, digits and line breaks, unless it is just one space already.
_PUNCTUATION_PATTERN = r"[^a-z\p{L}\p{N}\n](?:[^a-z\p{L}\p{N}\n]++|(?<! ))"


def _normalise_lines(text: Column) -> Column:
    """A text's lines as lower-case words between single spaces, without copyright lines and list marks."""
    lowered = concat(lit("\n"), lower(text))
    worded = replace(
        regexp_replace(lowered, _BOILERPLATE_PATTERN, "\n"), lit("&"), lit(" and ")
    )
    plain = btrim(regexp_replace(worded, _PUNCTUATION_PATTERN, " "), lit(" \n"))
    return transform(split(plain, "\n"), lambda line: trim(line))


def _normalise_spelling(wording: Column) -> Column:
    for variant, usual in EQUIVALENT_SPELLINGS.items():
        wording = replace(wording, lit(variant), lit(usual))
    return wording


def _digest(wording: Column) -> Column:
    return sha2(wording, 256)


def canonical_text(text: Column) -> Column:
    """The form in which all copies of a text agree."""
    return _normalise_spelling(
        array_join(array_remove(_normalise_lines(text), ""), " ")
    )


def _compute_part_digests(text: Column) -> Column:
    """The ``digest`` of the :func:`canonical_text` beside that of each ``part``: itself, its paragraphs and lines."""

    def parts_of(lines: Column) -> Column:
        filled = array_remove(lines, "")
        paragraphs = transform(
            split(array_join(lines, " "), "  "), lambda paragraph: trim(paragraph)
        )
        paragraphs = when(
            array_contains(lines, ""), array_remove(paragraphs, "")
        ).otherwise(array())
        return array_distinct(
            concat(array(array_join(filled, " ")), paragraphs, filled)
        )

    def digests_of(parts: Column) -> Column:
        initials = "".join(sorted({variant[0] for variant in EQUIVALENT_SPELLINGS}))
        has_variant = parts[0].rlike(
            f"(?=[{initials}])(?:{'|'.join(EQUIVALENT_SPELLINGS)})"
        )
        return transform(
            when(has_variant, transform(parts, _normalise_spelling)).otherwise(parts),
            _digest,
        )

    def beside_first(digests: Column) -> Column:
        return transform(
            digests, lambda part: struct(digests[0].alias("digest"), part.alias("part"))
        )

    return bind_once(
        bind_once(bind_once(_normalise_lines(text), parts_of), digests_of), beside_first
    )


def _compute_catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Each catalogue text's digest as ``part``, and its licence as an ``entry`` that sorts by how restrictive it is."""
    position = array_position(lit(list(TERMS)), col("terms"))
    strictness = when(position > 0, position).otherwise(len(TERMS) + 1)
    no_value = lit(None).cast("string")
    complete = catalogue.withColumns(
        {name: no_value for name in ("text", "digest") if name not in catalogue.columns}
    )
    of_text = bind_once(
        canonical_text(text_or_empty()),
        lambda wording: when(wording != "", _digest(wording)),
    )
    entry = struct(strictness, "terms", "licence").alias("entry")
    known = complete.dropna(subset="licence").select(
        coalesce("digest", of_text).alias("part"), entry
    )
    return known.dropna(subset="part").distinct()


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """The licences that each document states, according to a ``catalogue`` of ``licence``, ``terms`` and ``text``.

    In place of a text, the catalogue may give the ``digest`` that a scan of that text returns.
    Returns one row for each distinct ``doc_id`` and ``digest``, the SHA-256 of the canonical text, so repeated rows
    give one result. ``is_licence_text`` says whether the entire text is a known one. ``licences`` is then that
    licence, and otherwise the sorted list of all that its parts match. ``terms`` is the most restrictive of their
    :data:`TERMS`, unknown terms counting as the most restrictive of all, and null without a match.

    A null text, or one without words, matches nothing. Any change of wording makes a different text,
    and a notice in the middle of a line is not found. Texts of any length are read whole, and a null id is an id
    like any other. Other columns are ignored; no rows give no rows.
    """
    known = _compute_catalogue_digests(
        build_licence_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    parts = docs.select("doc_id", inline_outer(_compute_part_digests(text_or_empty())))
    is_entire = col("part") == col("digest")
    matches = (
        lookup_join(parts, known, ["part"], spread_by="doc_id", how="left")
        .filter(is_entire | col("entry").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            collect_set(when(is_entire, col("entry"))).alias("entire"),
            collect_set("entry").alias("all"),
        )
    )
    is_licence_text = size("entire") > 0
    entries = when(is_licence_text, col("entire")).otherwise(col("all"))
    return matches.select(
        "doc_id",
        "digest",
        is_licence_text.alias("is_licence_text"),
        sort_array(array_distinct(entries["licence"])).alias("licences"),
        array_max(entries)["terms"].alias("terms"),
    )
