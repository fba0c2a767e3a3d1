"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re

import pytest

from citeweave.llm import queries
from citeweave.llm.pii import PiiModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    uses_python_workers,
    read_sample_rows,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_high_confidence_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), []
    for seed in range(40):
        key = rng.randbytes(16).hex()
        word = generate_text(seed, 1)[:-1]
        texts += [
            f"Dear Anna {word}, your token = {key} is ready. Signed: Dr. Peter Hoffmann",
            f"See the {word} Foundation in New {word} for commit {key[::-1]}.",
            f"Call (212) 555-01{seed:02} about order 104-555-12{seed:02}, SSN 2{seed:02}-55-1234.",
            f"They are living at {seed + 1} {word} Street since chapter 3 {word} Tales.",
        ]
    return PiiModel.fit(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))


def test_sample_documents_match_reference_regexes(spark, medium_dir):
    result_df = queries.personal_data(spark, medium_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    secret_spans = []
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        spans = find_high_confidence_spans(text)
        expected_spans = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in HIGH_CONFIDENCE_RULES
        )
        digest = hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert rows_by_id[doc_id][1:6] == (*counts, digest)
        actual_spans = re.findall("[^,]+", rows_by_id[doc_id].spans)
        assert actual_spans[: len(expected_spans)] == expected_spans
        secret_matches = re.finditer(r'(?i)(?<=token = ")[0-9a-f]+', text)
        assert actual_spans[len(expected_spans) :] == [
            "secret:%d:%d" % match.span() for match in secret_matches
        ]
        secret_spans += actual_spans[len(expected_spans) :]
    assert (
        secret_spans
        and not uses_python_workers(result_df)
        and "Exchange" not in get_physical_plan(result_df)
    )


def test_random_strings_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [*"a_@.. -+(é𝔘\n", "a@b.c", "1", "25", "256", "007", "1.2.3"]
    fragments += ["+49 30", "4111111111111111"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1_500)]
    detections = sorted(model.detect(documents(spark, enumerate(texts))).collect())
    high_confidence_spans = [
        [span for span in row.spans if span.kind in HIGH_CONFIDENCE_RULES]
        for row in detections
    ]
    assert high_confidence_spans == [find_high_confidence_spans(text) for text in texts]
    assert {
        span.kind for spans in high_confidence_spans for span in spans
    } == HIGH_CONFIDENCE_RULES.keys()


def test_redacts_learned_pii_types_but_not_hard_negatives(spark, model):
    expected = {
        "Dear Laura Quillby, hello": "Dear <NAME>, hello",
        "password: 9f8e7d6c5b4a39281706f5e4d3c2b1a0": "password: <SECRET>",
        "phone (415) 555-0199 now": "phone <LOCAL_PHONE> now",
        "SSN 321-54-9876": "SSN <NATIONAL_ID>",
        "located at 12 Quillby Road.": "located at <ADDRESS>.",
        "𝔘 a@b.org, 10.0.0.1 and 4111111111111111@b.org!": "𝔘 <EMAIL>, <IP> and <EMAIL>!",
    }
    hard_negatives = [
        "in the General Public License",
        "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        "order 104-555-9876, 4111111111111112 or 1.2.3.256",
        "chapter 7 Great Tales",
    ]
    expected |= {text: text for text in hard_negatives}
    redacted_df = model.redact(documents(spark, enumerate(expected))).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(expected.values())


def test_conflicting_labeling_function_gets_lower_sensitivity(spark):
    texts = [
        f"{cue} sk_a1B2c3D4e5F6g7H8i9J{i}"
        for i in range(100)
        for cue in ("key", "hash")
    ]
    secret_reliability = PiiModel.fit(documents(spark, enumerate(texts))).reliabilities[
        "secret"
    ]
    regex, gazetteer, context = secret_reliability.sensitivity
    assert min(regex, gazetteer) > 0.95 and context < 0.65


def test_edge_case_rows_are_unchanged(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert model.redact(docs_df).collect() == docs_df.collect()
    assert model.detect(docs_df).collect() == [
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    ]


def test_handles_long_character_runs_and_many_spans(spark, model):
    long_runs = [
        "1" * 300_000,
        "1 " * 150_000,
        "@ " + "a" * 300_000,
        "+1" + "(" * 300_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 150_000, "é a@b.cd " * 30_000]
    redacted_df = model.redact(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        *long_runs,
        "<EMAIL>",
        "é <EMAIL> " * 30_000,
    ]


def test_handles_empty_corpus(spark):
    model = PiiModel.fit(documents(spark, []))
    assert model.detect(documents(spark, [])).collect() == []
    docs_df = documents(spark, [(1, "a@b.c Dear Anna Smith")])
    assert model.detect(docs_df).collect() == [(1, [("email", 0, 5)])]
