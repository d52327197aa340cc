"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from loadloom.llm import queries
from loadloom.llm.identifiers import find_identifier_spans
from loadloom.llm.sanitisation import DisclosureConfig, find_personal_data, sanitise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(re.sub(r"\D", "", value)) <= 15,
    ),
}


def reference_identifier_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_term_spans(texts):
    """Compute each document's sensitive term spans in pure Python, using the default thresholds."""
    term_pattern = re.compile(r"[^\W_]+")
    doc_freq = Counter(
        word
        for text in texts.values()
        for word in {word.lower() for word in term_pattern.findall(text)}
    )
    entity_docs = defaultdict(set)
    pair_docs = defaultdict(set)
    nearby_pairs = set()
    term_matches = {}
    for doc_id, text in texts.items():
        spans, gaps, max_end = reference_identifier_spans(text), [], 0
        for _, start, end in [*spans, (None, len(text), len(text))] if spans else []:
            gaps.append(list(term_pattern.finditer(text, max_end, max(start, max_end))))
            max_end = max(max_end, end)
        term_matches[doc_id] = [match for gap in gaps for match in gap]
        for index, (kind, start, end) in enumerate(spans):
            entity = kind, (
                text[start:end].lower()
                if kind in ("email", "ip")
                else re.sub(r"\D", "", text[start:end])
            )
            entity_docs[entity].add(doc_id)
            n_before = sum(map(len, gaps[: index + 1]))
            nearby_pairs |= {
                (entity, match[0].lower())
                for match in term_matches[doc_id][max(0, n_before - 5) : n_before + 5]
            }
            for match in term_matches[doc_id]:
                pair_docs[entity, match[0].lower()].add(doc_id)

    def count_duplicates(doc_ids):
        return len(doc_ids) - len({texts[doc_id] for doc_id in doc_ids})

    max_disclosure, n_texts = defaultdict(float), len(texts) - count_duplicates(
        set().union(*entity_docs.values())
    )
    for (entity, word), shared_docs in pair_docs.items():
        if (
            len(shared_docs) - count_duplicates(shared_docs) < 2
            and (entity, word) not in nearby_pairs
        ):
            continue
        information_content = math.log(
            n_texts / (len(entity_docs[entity]) - count_duplicates(entity_docs[entity]))
        )
        p_entity_given_term = (len(shared_docs) - count_duplicates(shared_docs)) / (
            max(doc_freq[word], len(shared_docs)) - count_duplicates(shared_docs)
        )
        disclosure = 1 + math.log(p_entity_given_term) / information_content
        max_disclosure |= {
            (doc_id, word): max(max_disclosure[doc_id, word], disclosure)
            for doc_id in entity_docs[entity]
        }
    return {
        doc_id: [
            ("removed" if disclosure >= 0.99 else "generalised", *match.span())
            for match in matches
            if (disclosure := max_disclosure[doc_id, match[0].lower()]) >= 0.9
        ]
        for doc_id, matches in term_matches.items()
    }


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def test_identifier_spans_match_reference_regexes_on_edge_cases(spark):
    parts = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "é",
        "😀",
        "1",
        "256",
        "007",
        "10.0.0.1",
        "+1 (202) 555-0143",
    ]
    parts += ["4111 1111 1111 1111", "4111111111111112", "30569309025904", "x", "\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)]
    rows = collect_dicts(
        make_documents(spark, texts).withColumn(
            "spans", find_identifier_spans(col("text"))
        )
    )
    for row in rows:
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["spans"]
        ] == reference_identifier_spans(row["text"])


def test_personal_data_query_matches_reference_without_python_workers(
    spark, data_dir, without_python_workers
):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }
    term_spans = reference_term_spans(texts)
    expected = {}
    for doc_id, text in texts.items():
        identifier_spans = reference_identifier_spans(text)
        expected[doc_id] = {
            "doc_id": doc_id,
            **{
                f"n_{kind}": sum(span[0] == kind for span in identifier_spans)
                for kind in REFERENCE_RULES
            },
            "base_sha256": hashlib.sha256(
                format_spans(identifier_spans).encode()
            ).hexdigest(),
            "spans": format_spans(
                sorted(identifier_spans + term_spans[doc_id], key=lambda span: span[1])
            ),
        }
    assert by_id(queries.personal_data(spark, data_dir)) == expected


def test_redacts_terms_by_disclosure_score_and_preserves_clean_documents(
    spark, without_broadcasts
):
    expected = {
        "call Quillfeather of Brackwater on +1 202 555 0143 Elm": "call [REMOVED] of [REMOVED] on [PHONE] [NAME]",
        "😀 +1 (202) 555-0143﻿: call QUILLFEATHER, Brackwater Elm": "😀 [PHONE]﻿: call [REMOVED], [REMOVED] [NAME]",
        f"+12025550143 {'on ' * 9}Brackwater": f"[PHONE] {'on ' * 9}[REMOVED]",
        "root@10.0.0.1 of Thistledown": "[EMAIL][IP] of [REMOVED]",
    }
    duplicates = ["invoice 4111-1111-1111-1111"] * 50
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "an invoice",
        "no invoice",
        "Elm",
        *(f"call {generate_text(9, seed)} of on" for seed in range(400)),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*expected, *duplicates, *clean_texts])
    )
    expected_texts = [*expected.values(), *["invoice [CARD]"] * 50, *clean_texts]
    assert collect_dicts(sanitise(docs), "doc_id") == collect_dicts(
        with_clashing_columns(make_documents(spark, expected_texts)), "doc_id"
    )


def test_min_texts_of_two_preserves_single_occurrence_terms(spark):
    docs = make_documents(
        spark,
        [
            "Fennimore zq@example.org oddity",
            "zq@example.org Fennimore",
            *["filler"] * 20,
        ],
    )
    rows = collect_dicts(sanitise(docs, DisclosureConfig(min_texts=2)), "doc_id")
    assert [row["text"] for row in rows[:2]] == [
        "[REMOVED] [EMAIL] oddity",
        "[EMAIL] [REMOVED]",
    ]


def test_redacts_recurring_name_at_any_distance_from_identifier(spark):
    body = "and so on " * 9
    expected = {
        f"Fennimore oddity {body}zq@example.org": f"[REMOVED] oddity {body}[EMAIL]",
        f"zq@example.org {body}Fennimore": f"[EMAIL] {body}[REMOVED]",
        "Larkspur +1 202 555 0143": "[REMOVED] [PHONE]",
        **{
            f"Larkspur {body * repeats}+1 202 555 0143": f"[REMOVED] {body * repeats}[PHONE]"
            for repeats in range(1, 5)
        },
    }
    duplicates = [f"rarity {body}xy@example.org"] * 2
    rows = collect_dicts(
        sanitise(make_documents(spark, [*expected, *duplicates, *[body] * 200])),
        "doc_id",
    )
    assert [row["text"] for row in rows] == [
        *expected.values(),
        *[f"rarity {body}[EMAIL]"] * 2,
        *[body] * 200,
    ]


def test_adjacent_identifier_does_not_prevent_name_redaction(spark):
    docs = make_documents(
        spark, ["Fennimore desk@example.org +1 202 555 0143", "desk@example.org"]
    )
    assert (
        collect_dicts(sanitise(docs), "doc_id")[0]["text"]
        == "[REMOVED] [EMAIL] [PHONE]"
    )


def test_term_spans_match_reference_across_term_frequencies(spark, without_broadcasts):
    rng, texts = random.Random(0), []
    for _ in range(600):
        person_id = int(rng.expovariate(0.08))
        words = [f"w{int(rng.expovariate(0.02))}" for _ in range(25)] + [
            f"name{person_id}"
        ] * (rng.random() < 0.8)
        words += [
            f"p{person_id}@example.org",
            f"10.0.0.{person_id // 2 * 2 if person_id < 20 else person_id}",
        ] * rng.randint(0, 2)
        texts += [" ".join(rng.sample(words, len(words)))] * rng.choice([1, 1, 1, 4])
    expected = reference_term_spans(dict(enumerate(texts)))
    assert {span[0] for spans in expected.values() for span in spans} == {
        "generalised",
        "removed",
    }
    for row in collect_dicts(find_personal_data(make_documents(spark, texts))):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] not in REFERENCE_RULES
        ]
        assert spans == expected[row["doc_id"]]


def test_redacts_all_names_in_two_versions_of_large_contact_list(spark):
    names, addresses = (
        " ".join(map(template.format, range(20_000)))
        for template in ("name{}", "user{}@example.org")
    )
    rows = collect_dicts(
        sanitise(
            make_documents(
                spark, [f"{names} {addresses}", f"{addresses} {names}", "filler"]
            )
        ),
        "doc_id",
    )
    assert [Counter(row["text"].split()) for row in rows[:2]] == [
        {"[REMOVED]": 20_000, "[EMAIL]": 20_000}
    ] * 2


def test_handles_very_long_tokens_and_many_matches(spark):
    addresses = [f"user{index}@example.org" for index in range(30_000)]
    texts = [
        "é ".join(addresses),
        "7" * 300_000,
        f"{'a' * 300_000} x@y{'.z' * 100_000}",
    ]
    actual = [
        row["text"]
        for row in collect_dicts(sanitise(make_documents(spark, texts)), "doc_id")
    ]
    assert actual == [
        "[REMOVED] ".join(["[EMAIL]"] * 30_000),
        texts[1],
        "[REMOVED] [EMAIL]",
    ]


def test_handles_duplicate_rows_null_ids_and_entity_in_every_document(spark):
    docs = make_documents(
        spark, ["see a@b.org", "see a@b.org", "see a@b.org now"], doc_id=[1, 1, None]
    )
    rows = collect_dicts(find_personal_data(docs), "doc_id")
    assert [
        (row["doc_id"], [span["kind"] for span in row["spans"]]) for row in rows
    ] == [
        (None, ["email"]),
        (1, ["email"]),
        (1, ["email"]),
    ]
