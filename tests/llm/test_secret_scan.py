import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotband.llm.queries import secret_findings
from spotband.llm.secret_scan import (
    DEFAULT_RULES,
    FORMAT_RULES,
    find_candidate_documents,
    find_secrets,
    redact_secrets,
    trigram_postings,
)
from spotband.llm.trigrams import SegmentIndex, trigram_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_docs_df,
    get_physical_plan,
    random_text,
    add_extra_columns,
)

# These credentials are dummy test values.
HEX = "0123456789abcdef" * 2
SAMPLE_SECRETS = {
    "assign": "🦜 Api_Key' : 'example-value'",
    "access": "AKIA" + "EXAMPLE0" * 2,
    "hex": HEX,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nmade-up\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "google": "AIza" + "X" * 35,
    "stripe": "sk_test_" + "X" * 16,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Authorization: Bearer " + "X" * 16,
    "url_password": "https://user:made-up@example.org",
}
NEAR_MISSES = [
    "token: token: abcdef",
    "secret=short",
    "AKIA" + "X" * 15,
    HEX[:23],
    "toKen=abcdefg",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *SAMPLE_SECRETS.values(),
    *NEAR_MISSES,
    f'{random_text(80_000, seed=1)} token = "{HEX}"',
]

patterns = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "é", "[ab]", "[a-c]", "[^a]", ".", r"\w", r"\b", "(?!ab)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "+", "{2}", "{0,2}"])).map(
            lambda p: "(?:{}){}".format(*p)
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=6,
)


def reference_scan(text, whole=()):
    matches = [
        (
            match.start(0 if rule.kind in whole else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (DEFAULT_RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


@settings(max_examples=300)
@given(patterns, st.lists(st.text("abcABé ", max_size=9), min_size=1, max_size=25))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    if query := trigram_query(pattern):
        candidates = SegmentIndex([text.encode() for text in texts]).candidates(query)
        assert {
            i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        } <= {*candidates}


def test_postings_are_intersected_per_document():
    index = SegmentIndex([b"xABCDx", b"abc", b"bcd", b"", b"ab", b"cd", b"wxyz"])
    assert index.candidates(trigram_query("abcd")) == [0]
    assert index.candidates(trigram_query("abcd|w?xyz")) == [0, 6]


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [rule.kind for rule in DEFAULT_RULES if not trigram_query(rule.pattern)] == [
        "hex"
    ]
    assert not any(
        map(trigram_query, ["ab", "abc|d", "(abc)*", "(?!abc)x", "(?iu:sss)"])
    )


def test_indexed_scan_matches_full_scan(spark):
    secrets_df = find_secrets(add_extra_columns(documents(spark, TEXTS), "secrets"))
    actual = {
        text: list(map(tuple, row.secrets))
        for text, row in zip(TEXTS, secrets_df.collect(), strict=True)
    }
    assert actual == {text: reference_scan(text) for text in TEXTS}
    assert all(
        [secret[0] for secret in actual[text]] == [kind]
        for kind, text in SAMPLE_SECRETS.items()
    )
    assert actual[SAMPLE_SECRETS["assign"]] == [("assign", 14, 27)]
    assert not any(actual[text] for text in NEAR_MISSES)
    assert "Exchange" not in get_physical_plan(secrets_df)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are dummy test values.
    expected = {
        SAMPLE_SECRETS["assign"]: (1, 0, 0, "assign:2:27"),
        f'é TOKEN="{HEX}" {SAMPLE_SECRETS["access"]}': (
            1,
            1,
            1,
            "assign:2:41,hex:9:41,access:43:63",
        ),
        "password = short": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = index_by_id(secret_findings(spark, str(tmp_path)))
    for doc_id, (*counts, spans) in enumerate(expected.values()):
        assert rows_by_id[doc_id][1:] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_redaction_replaces_overlapping_secrets_once(spark):
    rows = [(1, f'é token="{HEX}" é'), (2, "clean"), (2, "clean"), (None, None)]
    docs = add_extra_columns(make_docs_df(spark, rows), "_redacted")
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        'é token="<SECRET>" é',
        "clean",
        "clean",
        None,
    ]


def test_precomputed_index_prunes_candidate_documents(spark):
    docs = documents(spark, TEXTS)
    postings_df = trigram_postings(docs)
    candidates = {
        row.text
        for row in index_by_id(
            find_candidate_documents(docs, postings_df, FORMAT_RULES)
        ).values()
    }
    assert candidates == {SAMPLE_SECRETS[rule.kind] for rule in FORMAT_RULES}
    assert find_candidate_documents(docs, postings_df, DEFAULT_RULES) is docs


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets, trigram_postings])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
