"""Tests for PII redaction. All addresses, card numbers and phone numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql.functions import col, inline

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    data_dir,
    make_documents_df,
    load_sample_texts,
    uses_python_udf,
)
from tests.support import collect_multiset
from wiretally.llm import queries
from wiretally.llm.identifiers import find_identifiers
from wiretally.llm.pii import sanitise

WORD = re.compile(r"[^\W_]+")


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(text)))
    )
    return 13 <= len(digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


def is_ip(text):
    return all(int(octet) <= 255 for octet in text.split("."))


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_identifier_spans(spark, texts):
    spans_by_id = collect_by_id(
        make_documents_df(spark, texts), find_identifiers(col("text"))
    )
    return [[tuple(span[:3]) for span in spans_by_id[i]] for i in range(len(texts))]


def test_identifiers_match_reference_regexes(spark):
    fragments = [
        *"@..+- ()_a0é😀\n",
        "1.2",
        "255",
        "256",
        "0007",
        "x@y.z",
        "+49 30",
        "4111 " * 2,
    ]
    fragments += ["4111111111111111", "9" * 12, "10.0.0.1"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0000000000001.2.3.4",
    ]
    expected = [reference_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert collect_identifier_spans(spark, texts) == expected


def test_long_repetitive_input_does_not_hang_or_overflow(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "+" + "1 " * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    assert collect_identifier_spans(spark, texts) == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
    ]


def test_quasi_identifiers_are_generalised_or_removed(spark):
    expected = {
        "the falconer Zyxt is ann@example.org": "the fal*  is [EMAIL]",
        "ANN@example.org is the Falconer, zyxt": "[EMAIL] is the fal*, ",
        # Duplicate texts count only once.
        "the hermit is bob@example.org": "the hermit is [EMAIL]",
        # A term that is common across the corpus does not identify an entity.
        "the weather 10.0.0.1": "the weather [IP]",
        "10.0.0.1 is weather": "[IP] is weather",
        # Spans of different kinds may overlap.
        "+4222 2222 2222 2 or 10.9.8.7@example.org": "[PHONE] or [EMAIL]",
        "\ufeff😀 10.6.6.6\ufeff": "\ufeff😀 [IP]\ufeff",
        "; ".join(f"10.1.{n // 250}.{n % 250}" for n in range(5000)): "; ".join(
            ["[IP]"] * 5000
        ),
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(f"the weather is fine in fall {n}" for n in range(50)),
    ]
    texts = [*expected, *["the hermit is bob@example.org"] * 3, *clean_texts]
    df = sanitise(
        make_documents_df(spark, texts, [None, *[7] * len(texts)]), min_texts=2
    )
    assert not uses_python_udf(df)
    actual = collect_multiset(df, "text", "sanitised", "key")
    assert actual.total() == len(texts)
    assert set(actual) == {(text, expected.get(text, text), "mine") for text in texts}


def test_recurring_term_is_masked_regardless_of_distance_from_entity(spark):
    # Synthetic letters with a name in the heading and an email address in the signature.
    body = " the weather is fine" * 20
    expected = {
        f"Zyxt{body} ann@example.org": f"{body} [EMAIL]",
        f"ZYXT,{body} ann@example.org": f",{body} [EMAIL]",
        # The term is near the entity in only one of its texts.
        f"Qwop{body} bob@example.org": f"{body} [EMAIL]",
        "Qwop is bob@example.org": " is [EMAIL]",
        # Duplicate texts do not count as a recurrence.
        f"Vrill{body} ann@example.org": f"Vrill{body} [EMAIL]",
    }
    texts = [*expected, *expected, *(f"the weather is fine {n}" for n in range(50))]
    sanitised = collect_by_id(sanitise(make_documents_df(spark, texts)), "sanitised")
    assert sanitised == {
        doc_id: expected.get(text, text) for doc_id, text in enumerate(texts)
    }


def test_masked_terms_match_reference_cooccurrence_counts(spark):
    texts = load_sample_texts() + load_sample_texts()[:50]
    expected = Counter()
    term_counts = Counter(
        term for text in texts for term in set(WORD.findall(text.lower()))
    )
    entity_counts, pair_counts, parsed_docs = Counter(), Counter(), []
    texts_by_pair = defaultdict(list)
    for original in texts:
        text = original
        mentions = [
            ((kind, text[a:b].lower()), a, b) for kind, a, b in reference_spans(text)
        ]
        for _, start, end in mentions:
            text = text[:start] + " " * (end - start) + text[end:]
        words = [(match[0].lower(), match.start()) for match in WORD.finditer(text)]
        nearby_pairs = {
            (entity, term)
            for (entity, start, end), (term, offset) in product(mentions, words)
            if start - 128 <= offset <= end + 128 - len(term)
        }
        parsed_docs.append(({entity for entity, _, _ in mentions}, words))
        entity_counts.update(parsed_docs[-1][0])
        pair_counts.update(nearby_pairs)
        for pair in product(parsed_docs[-1][0], {term for term, _ in words}):
            texts_by_pair[pair].append(original)
    pair_counts |= Counter(
        {
            pair: len(pair_texts)
            for pair, pair_texts in texts_by_pair.items()
            if len(set(pair_texts)) > 1
        }
    )
    for doc_id, (entities, words) in enumerate(parsed_docs):
        for term, start in words:
            prior = {entity: entity_counts[entity] / len(texts) for entity in entities}
            if any(
                pair_counts[e, term] / term_counts[term] >= prior[e] ** 0.1
                for e in entities
            ):
                expected[doc_id, start] += 1
    spans_df = sanitise(make_documents_df(spark, texts)).select(
        "doc_id", inline("spans")
    )
    assert (
        expected
        and collect_multiset(spans_df.filter("kind = 'term'"), "doc_id", "start")
        == expected
    )


def test_masks_term_linked_to_thousands_of_entities_in_one_document(spark):
    log_text = " ".join(f"zyxt 10.1.{n // 250}.{n % 250}" for n in range(20_000))
    sanitised = collect_by_id(
        sanitise(make_documents_df(spark, [log_text, "other"])), "sanitised"
    )
    assert sanitised == {0: " ".join([" [IP]"] * 20_000), 1: "other"}


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []


def test_query_lists_identifiers_first_and_reports_no_spans_without_pii(spark):
    texts = load_sample_texts("sf0.01")
    n_docs_with_terms = 0
    for row in queries.personal_data(spark, data_dir("sf0.01")).collect():
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.partition(",term")[0] == serialized
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert spans or not row.spans
        n_docs_with_terms += row.n_term > 0
    assert n_docs_with_terms
