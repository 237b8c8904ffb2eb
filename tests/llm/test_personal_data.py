"""Test PII detection against reference regexes, and pattern bootstrapping against a pure-Python implementation.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re
from collections import defaultdict

import pandas as pd

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df
from tillcast.llm import queries
from tillcast.llm.bootstrap import CONFIDENCE_SCALE, BootstrapConfig
from tillcast.llm.personal_data import find_personal_data
from tillcast.sources.scratch import create_literal_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    )
    return sorted(spans, key=lambda span: span[1])


def get_identifier_values(spans):
    return [span.value for span in spans if span.kind == "identifier"]


def test_seed_spans_match_reference_regexes(spark, plans_behind):
    rng = random.Random(13)
    fragments = [
        "a@b.c",
        "x",
        "10.0.0.255",
        "1.2.3.256",
        "0000000000007.1.1.1",
        "99999999999.1.1.1",
        "4111 1111 1111 1111",
    ]
    fragments += [
        "4111-1111-1111-1112",
        "+1 (555) 010-2030",
        "+30569309025904",
        "7",
        "😀",
        "é",
        *"@._%+-  \n(",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "a@b.c_d@e.f%g@h.i",
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
    ]
    result_df = find_personal_data(make_documents_df(spark, enumerate(texts)))
    spans_by_doc = collect_by_doc_id(result_df, "spans")
    for doc_id, text in enumerate(texts):
        seeds = [span[:3] for span in spans_by_doc[doc_id] if span.kind != "identifier"]
        assert seeds == reference_seed_spans(text), text
        for span in spans_by_doc[doc_id]:
            assert text[span.start : span.end] == span.value
            assert span[:3] in seeds or all(
                end <= span.start or span.end <= start for _, start, end in seeds
            )
    assert {span.kind for spans in spans_by_doc.values() for span in spans} >= set(
        REFERENCE_RULES
    )
    assert not re.search("Python|Arrow|Pandas", plans_behind(result_df))


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    fragments = ["ab", "1", "1 ", "a.", "a-", "+1", "1.1 "]
    texts = [fragment * 100_000 + "; x@y.z" for fragment in fragments] + [
        "x@y" + ".z" * 100_000,
        "to 1.2.3.4 " * 30_000,
    ]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(make_documents_df(spark, enumerate(texts))), "spans"
    )
    assert [len(spans_by_doc[doc_id]) for doc_id in range(len(texts))] == [1] * (
        len(texts) - 1
    ) + [30_000]
    assert all(
        spans_by_doc[doc_id][-1].end == len(text.strip())
        for doc_id, text in enumerate(texts)
    )


def test_bootstrap_iteratively_discovers_new_identifiers_and_patterns(spark):
    local_numbers = [f"030/55501{number}" for number in range(10, 20)]
    texts = {
        "first step": f"Please CALL: {local_numbers[0]}!",
        "second step": "her badge is ZX-90417, they say",
        "known from elsewhere": f"({local_numbers[1]})",
        "unreliable pattern": "see A-113-B7",
        "too little support": "write me77@localhost",
        "no identifiers": "please call tomorrow, or call 911",
    }
    background = [f"please call +49 30 5550 {number} now" for number in range(100, 160)]
    background += [f"call {number}. Badge is {number}" for number in local_numbers]
    background += [
        f"see {item}"
        for number in range(5)
        for item in (f"10.0.0.{number}", f"ISO-900{number}")
    ]
    background += ["write a@example.org", "write b@example.org"] * 50
    docs_df = make_documents_df(spark, enumerate([*texts.values(), *background]))

    spans_by_doc = collect_by_doc_id(find_personal_data(docs_df), "spans")
    expected = [local_numbers[:1], ["ZX-90417"], local_numbers[1:2], [], [], []]
    assert [
        get_identifier_values(spans_by_doc[doc_id]) for doc_id in range(len(texts))
    ] == expected
    assert (spans_by_doc[0][0].pattern, spans_by_doc[1][0].pattern) == (
        "please call _",
        "is _",
    )
    assert 1 > spans_by_doc[0][0].confidence > spans_by_doc[1][0].confidence > 0.7
    assert not collect_by_doc_id(
        find_personal_data(docs_df, BootstrapConfig(steps=1)), "spans"
    )[1]


def test_confidence_propagation_matches_reference_with_high_degree_nodes(spark):
    rng = random.Random(3)
    seeds = set(range(0, 300, 2))
    edges = {(f"p{rng.randrange(150)}", rng.randrange(300)) for _ in range(700)}
    edges |= {("hub", i) for i in range(300)} | {(f"p{i}", 1) for i in range(150)}
    instances_by_pattern = defaultdict(list)
    for pattern, instance in edges:
        instances_by_pattern[pattern].append(instance)

    trusted, trusted_counts = dict.fromkeys(seeds, CONFIDENCE_SCALE), []
    for _ in range(3):
        previous, trusted = trusted, dict.fromkeys(seeds, CONFIDENCE_SCALE)
        for instances in instances_by_pattern.values():
            confidence = sum(previous.get(instance, 0) for instance in instances) // (
                len(instances) + 1
            )
            if (
                confidence >= 0.55 * CONFIDENCE_SCALE
                and sum(instance in previous for instance in instances) >= 3
            ):
                trusted |= {
                    instance: max(confidence, trusted.get(instance, 0))
                    for instance in instances
                }
        trusted_counts.append(len(trusted))

    rows = ((pattern, str(instance), instance in seeds) for pattern, instance in edges)
    edges_df = create_literal_df(
        spark, rows, "pattern string, instance string, is_seed boolean"
    )
    actual = (
        BootstrapConfig(steps=3, min_confidence=0.55)
        .trusted_instances(edges_df)
        .collect()
    )
    assert len(seeds) < trusted_counts[0] < trusted_counts[1] < trusted_counts[2]
    assert {int(row.instance): row.confidence for row in actual} == {
        key: value / CONFIDENCE_SCALE for key, value in trusted.items()
    }


def test_personal_data_job_counts_and_lists_spans(spark, larger_dir):
    actual = collect_by_doc_id(queries.personal_data(spark, larger_dir))
    docs = pd.read_parquet(f"{larger_dir}/documents.parquet")
    for doc_id, text in zip(docs.doc_id, docs.text):
        seeds, row = reference_seed_spans(text), actual[doc_id]
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in seeds]
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            [span[0] for span in seeds].count(kind) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_RULES))
        ] == expected_spans
    assert len(actual) == len(docs) and any(row.spans for row in actual.values())
