"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm.containment import ContainmentIndex
from formcast.llm.license_notices import PHRASES, TEMPLATES
from formcast.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    prose,
    with_duplicates_and_null_id,
)

SORTED_SETS_STRATEGY = st.sets(st.integers(0, 15), min_size=1).map(sorted)


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_scan(text):
    words = tokenize_words(text)
    phrases = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    templates = [
        (label, set(pairwise(tokenize_words(text))), set(pairwise(tokenize_words(key))))
        for label, text, key in TEMPLATES
    ]
    stride = (
        3 * max(len(tokenize_words(template.text)) for template in TEMPLATES) // 2 + 1
    )
    notices = []
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride]))
        for label, bigrams, required_bigrams in templates:
            if (
                containment := len(bigrams & block_bigrams) / len(bigrams)
            ) >= 0.7 and required_bigrams <= block_bigrams:
                notices.append(
                    (label, start, min(start + 2 * stride, len(words)), containment)
                )
    return len(words), phrases, notices


@settings(deadline=None, database=None)
@given(
    st.lists(SORTED_SETS_STRATEGY, max_size=8),
    SORTED_SETS_STRATEGY,
    st.sampled_from([0.1, 0.5, 0.7, 0.8, 1.0]),
)
def test_containment_index_matches_brute_force(templates, block, threshold):
    scores = enumerate(
        len(set(tokens) & set(block)) / len(tokens) for tokens in templates
    )
    assert sorted(ContainmentIndex(templates, threshold).contained(block)) == [
        pair for pair in scores if pair[1] >= threshold
    ]


def test_finds_all_license_phrases_and_notices(spark):
    rng = random.Random(2)
    notices = [
        apply_random_edits(rng, template.text, n_edits)
        for template in TEMPLATES
        for n_edits in (0, 1, 2)
    ]
    texts = [
        f"{prose(rng, rng.randrange(130))} {notice} {prose(rng, rng.randrange(50))}"
        for notice in notices
    ]
    texts += [
        None,
        "",
        "under the",
        "mit license",
        "cc by ncé",
        "CC_BY-NC cc by nc",
        f"{prose(rng, 100_000)} cc by nc",
    ]
    rows = with_duplicates_and_null_id(list(enumerate(texts)))
    actual = scan_licenses(make_documents_df(spark, rows)).collect()
    assert sorted((str(row[0]), *row[1:]) for row in actual) == sorted(
        (str(doc_id), *reference_scan(text)) for doc_id, text in rows
    )
    labels_by_doc = {
        row.doc_id: {notice.label for notice in row.notices} for row in actual
    }
    assert [labels_by_doc[3 * i] for i in range(len(TEMPLATES))] == [
        {template.label} for template in TEMPLATES
    ]


def test_handles_empty_input_and_empty_patterns(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    assert scan_licenses(
        make_documents_df(spark, [(1, "cc by nc")]), [], {}
    ).collect() == [(1, 3, [], [])]
