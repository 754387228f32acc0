"""The secret scan equals a plain scan in Python. All credentials here are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
import regex

from claimloom.llm import queries
from claimloom.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES, scan_secrets
from tests.helpers import read_stored_rows
from tests.llm.corpus import documents, make_edge_case_rows, get_physical_plan

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_known_format_spans(text):
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [
        *((*m.span(), "assign") for m in assignments if len(m[2]) >= 6),
        *(
            (*m.span(), "access")
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            (*m.span(), "hex")
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[0])


def entropy(text):
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def find_all_spans(text):
    spans = [(*span, None) for span in find_known_format_spans(text)]
    for i, char_class in enumerate(CHARACTER_CLASSES):
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]{{20,}}", text):
            candidate = match[0]
            in_narrower_class = any(
                set(candidate) <= set(c.alphabet) for c in CHARACTER_CLASSES[:i]
            )
            if not in_narrower_class and not any(
                regex.search(pattern, candidate) for pattern in ALLOW_LIST
            ):
                max_entropy = max(
                    entropy(candidate[pos : pos + 20])
                    for pos in range(len(candidate) - 19)
                )
                spans += [
                    (*match.span(), char_class.kind, pytest.approx(max_entropy))
                ] * (max_entropy >= char_class.min_bits)
    return sorted(spans, key=lambda span: span[0])


def scan(spark, texts, **kwargs):
    rows = scan_secrets(documents(spark, list(enumerate(texts))), **kwargs).collect()
    return [[tuple(span)[:3] for span in row.secrets] for row in sorted(rows)]


def test_spans_match_hand_computed_offsets(spark):
    expected_spans = {
        "😀é API_KEY : 'abc.def' end": [(3, 21, "assign")],
        "token=12345 passwd=123456": [(12, 25, "assign")],
        # The first match consumes the second keyword as its value, then is rejected as too short.
        "token=token: abcdefg": [],
        # The Kelvin sign and the long s must not be case-folded to ASCII letters.
        "to\u212aen=abcdef ſecret=abcdef": [],
        "AKIA" + "A" * 15 + " xAKIA" + "A" * 16: [(21, 41, "access")],
        "secret=" + "ab" * 12: [(0, 31, "assign"), (7, 31, "hex")],
    }
    assert scan(spark, expected_spans) == list(expected_spans.values())


def test_detects_high_entropy_substring_in_low_entropy_string(spark):
    key = "q7Zp2LxV9mKd4TbW8sRj"
    assert scan(spark, [f"see {'A' * 300}{key}{'A' * 300}."]) == [
        [(4, 624, "entropy_mixed")]
    ]


def test_allow_list_suppresses_false_positives_but_not_known_formats(spark):
    false_positives = [
        "9f1c2b7e-4d3a-4c58-b6e0-a1d27f83c59e",
        "quickBrownFoxJumpsOverLazyDog",
        "/usr/local/share/jumping-vixen/config2",
        "abcdefghijklmnopqrstuvwxyz012",
        "EXAMPLEq7Zp2LxV9mKd4TbW8sRj",
    ]
    assert scan(spark, false_positives) == [[]] * len(false_positives)
    assert all(scan(spark, false_positives, allow_list=()))
    assert scan(spark, ["password=changeme"]) == [[(0, 17, "assign")]]


def test_random_and_edge_case_texts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "\n",
        "é😀",
        "token",
        "Password",
        "apikey",
        "=",
        ": ",
        '"',
        "AKIA",
        "-",
    ]
    alphabets = [
        "0123456789abcdef",
        "ab1",
        *(char_class.alphabet for char_class in CHARACTER_CLASSES),
    ]

    def generate_fragment():
        random_string = "".join(
            rng.choices(rng.choice(alphabets), k=rng.randint(3, 40))
        )
        return random_string if rng.random() < 0.25 else rng.choice(fragments)

    texts = [
        "".join(generate_fragment() for _ in range(length))
        for length in [60] * 80 + [12_000]
    ]
    texts += [
        "token=abcdef " * 1000,
        "".join(rng.choices(string.ascii_letters + "019", k=30_000)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    scanned_rows = scan_secrets(documents(spark, rows)).collect()
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        assert [tuple(span) for span in row.secrets] == find_all_spans(row.text or "")
    assert len({span.kind for row in scanned_rows for span in row.secrets}) == 6
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_secret_spans_query_matches_reference_without_python_udfs(spark, tables):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind, *_ in spans)

    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(tables, "documents")
    }
    result_df = queries.secret_spans(spark, tables)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    for doc_id, *counts, digest, spans in result_df.collect():
        text = texts.pop(doc_id)
        kinds = [kind for _, _, kind in find_known_format_spans(text)]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert (
            digest
            == hashlib.sha256(
                format_spans(find_known_format_spans(text)).encode()
            ).hexdigest()
        )
        assert spans == format_spans(find_all_spans(text))
    assert not texts
